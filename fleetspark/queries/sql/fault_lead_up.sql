SELECT f.event_id, f.scooter_id, f.ts, f.anomaly_type, count(r.ts) AS readings,
    count(*) FILTER (r.is_anomaly) AS earlier_anomalies, max(r.speed_kmh) AS max_speed_kmh,
    avg(r.speed_kmh::DOUBLE) AS mean_speed_kmh, min(r.battery_pct) AS min_battery_pct
FROM readings f
LEFT JOIN readings r ON r.scooter_id = f.scooter_id AND r.us >= f.us - 300000000 AND r.us < f.us
WHERE f.anomaly_type IN ('topple', 'motor_fault') GROUP BY ALL
