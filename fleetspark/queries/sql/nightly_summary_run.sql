WITH trips AS (
    SELECT make_timestamp(epoch_us(started_at))::DATE AS report_date, distance_km, revenue_tl
    FROM merged_trips
),
fresh AS (
    SELECT report_date, count(*), sum(distance_km), sum(revenue_tl)
    FROM trips WHERE report_date = '2025-10-05' GROUP BY report_date
),
figures (table_name, report_date, n, distance, money) AS (
    SELECT 'trips', report_date, 1, distance_km, revenue_tl FROM trips
    UNION ALL SELECT 'daily_hotspots', report_date, ride_count, total_km, NULL FROM merged_hotspots
    UNION ALL SELECT 'daily_revenue', * FROM fresh
    UNION ALL SELECT 'daily_revenue', report_date, total_trips, total_km, total_revenue_tl
        FROM stored_revenue ANTI JOIN fresh USING (report_date)
)
SELECT table_name, report_date, count(*) AS row_count, sum(n)::BIGINT AS rides,
    sum(distance)::DECIMAL(20, 3) AS km, sum(money)::DECIMAL(20, 2) AS revenue_tl
FROM figures GROUP BY ALL
