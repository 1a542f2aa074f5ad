WITH steps AS (
    SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0, lag(us) OVER w AS us0
    FROM riding WHERE located WINDOW w AS (PARTITION BY trip_id, scooter_id ORDER BY ts, event_id)
)
SELECT event_id, 'speed_range' AS check_name, scooter_id, ts
FROM telemetry WHERE speed_kmh < 0 OR speed_kmh > 25
UNION ALL
SELECT event_id, 'battery_range', scooter_id, ts
FROM telemetry WHERE battery_pct < 0 OR battery_pct > 100
UNION ALL
SELECT event_id, 'same_instant', scooter_id, ts
FROM telemetry QUALIFY event_id > min(event_id) OVER (PARTITION BY scooter_id, ts)
UNION ALL
SELECT event_id, 'odometer_fell', scooter_id, ts FROM riding WHERE odometer_km IS NOT NULL
QUALIFY odometer_km < lag(odometer_km) OVER (PARTITION BY trip_id, scooter_id ORDER BY ts, event_id)
UNION ALL
SELECT event_id, 'gps_jump', scooter_id, ts FROM steps
WHERE 2 * 6371000 * asin(least(1, sqrt(sin(radians(lat - lat0) / 2) ** 2
        + cos(radians(lat)) * cos(radians(lat0)) * sin(radians(lon - lon0) / 2) ** 2)))
    > 100 + 20 * (us - us0) / 1e6
