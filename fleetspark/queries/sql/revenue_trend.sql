WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS d FROM dated_trips
)
SELECT d AS report_date,
    coalesce(sum(t.revenue_tl) FILTER (day = d), 0)::DECIMAL(20, 2) AS revenue_tl,
    coalesce(sum(t.revenue_tl) FILTER (day > d - 7), 0)::DECIMAL(20, 2) AS revenue_7d_tl,
    count(DISTINCT scooter_id) FILTER (day > d - 7) AS vehicles_7d,
    coalesce(sum(t.revenue_tl) FILTER (day >= date_trunc('month', d)), 0)::DECIMAL(20, 2)
        AS month_to_date_tl,
    coalesce(sum(t.revenue_tl) FILTER (day = d), 0)::DOUBLE
        / nullif(sum(t.revenue_tl) FILTER (day = d - 7), 0) - 1 AS week_change
FROM days JOIN dated_trips t ON day <= d GROUP BY d
