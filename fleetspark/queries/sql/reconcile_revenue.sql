WITH billed AS (
    SELECT day AS report_date, count(*) AS n, sum(distance_km)::DECIMAL(20, 3) AS km,
        sum(revenue_tl)::DECIMAL(20, 2) AS tl
    FROM dated_trips GROUP BY day
)
SELECT report_date,
    CASE WHEN s.report_date IS NULL THEN 'missing' WHEN n IS NULL THEN 'no_trips'
        ELSE 'differs' END AS status,
    total_trips AS booked_trips, n AS billed_trips, total_km AS booked_km, km AS billed_km,
    total_revenue_tl AS booked_tl, tl AS billed_tl
FROM stored_revenue s FULL JOIN billed USING (report_date)
WHERE status <> 'differs' OR total_trips IS DISTINCT FROM n OR total_km IS DISTINCT FROM km
    OR total_revenue_tl IS DISTINCT FROM tl
