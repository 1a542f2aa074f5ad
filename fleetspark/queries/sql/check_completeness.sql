WITH counts AS (
    SELECT 'device_readings' AS table_name, count(*) AS n,
        [count(event_id), count(scooter_id), count("timestamp"), count(speed_kmh),
            count(battery_pct)]
            AS filled
    FROM device_readings
    UNION ALL SELECT 'telemetry', count(*),
        [count(event_id), count(scooter_id), count(ts), count(speed_kmh), count(battery_pct)]
    FROM telemetry
    UNION ALL SELECT 'alert_docs', count(*),
        [count(event_id), count(scooter_id), count("timestamp"), count(speed_kmh),
            count(battery_pct)]
    FROM alert_docs
)
SELECT table_name, unnest(['event_id', 'scooter_id', 'ts', 'speed_kmh', 'battery_pct'])
    AS column_name,
    n AS total_rows, n - unnest(filled) AS null_rows, n = unnest(filled) AS passed
FROM counts
