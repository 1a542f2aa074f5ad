SELECT grain, period_start, scooter_id, count(*) AS total_trips,
    count(DISTINCT scooter_id) AS active_vehicles, sum(distance_km)::DECIMAL(20, 3) AS total_km,
    sum(revenue_tl)::DECIMAL(20, 2) AS total_revenue_tl,
    (sign(total_km) * ((abs(2000 * total_km)::HUGEINT + count(distance_km))
        // nullif(2 * count(distance_km), 0)) * 0.001)::DECIMAL(10, 3) AS avg_trip_km
FROM (
    SELECT *, date_trunc(grain, day)::DATE AS period_start
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM dated_trips)
)
GROUP BY grain, period_start, ROLLUP (scooter_id)
