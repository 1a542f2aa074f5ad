WITH fresh AS (
    SELECT day AS report_date, count(*)::INT AS total_trips,
        sum(distance_km)::DECIMAL(12, 3) AS total_km,
        sum(revenue_tl)::DECIMAL(12, 2) AS total_revenue_tl,
        (sign(total_km) * ((abs(2000 * total_km)::HUGEINT + count(distance_km))
            // nullif(2 * count(distance_km), 0)) * 0.001)::DECIMAL(8, 3) AS avg_trip_km,
        to_timestamp(epoch(day + INTERVAL 26 HOUR)) AS created_at
    FROM dated_trips WHERE day IN ('2025-10-04', '2025-10-05') GROUP BY day
)
SELECT * FROM fresh UNION ALL SELECT * FROM stored_revenue ANTI JOIN fresh USING (report_date)
