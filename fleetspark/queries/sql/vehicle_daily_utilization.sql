WITH days AS (
    SELECT scooter_id, day AS report_date, count(*) AS n, count(*) FILTER (is_anomaly) AS anomalies
    FROM readings GROUP BY ALL
)
SELECT scooter_id, report_date AS event_date, n AS readings, anomalies, count(trip_id) AS trips,
    coalesce(sum(distance_km), 0)::DECIMAL(20, 3) AS km,
    (coalesce(sum(epoch_us(ended_at) - epoch_us(started_at)), 0)::BIGINT * 0.000001)::DECIMAL(20, 6)
        AS ride_seconds,
    ride_seconds::DOUBLE / 86400 AS utilization
FROM days LEFT JOIN fragments USING (scooter_id, report_date)
GROUP BY scooter_id, report_date, n, anomalies
