WITH counts AS (
    SELECT
        (round(location.lat::VARCHAR::DECIMAL(26, 22) * 200) * 0.005)::DECIMAL(8, 5) AS grid_lat,
        (round(location.lon::VARCHAR::DECIMAL(26, 22) * 200) * 0.005)::DECIMAL(8, 5) AS grid_lon,
        anomaly_type, count(DISTINCT event_id) AS alerts
    FROM alert_rows
    WHERE located AND is_anomaly AND event_id IS NOT NULL AND trip_id IS NOT NULL GROUP BY ALL
),
traffic AS (SELECT grid_lat, grid_lon, count(DISTINCT trip_id) AS n FROM riding GROUP BY ALL)
SELECT counts.*, coalesce(n, 0) AS rides, 100 * alerts / n AS alerts_per_100_rides
FROM counts LEFT JOIN traffic USING (grid_lat, grid_lon)
