WITH copies AS (SELECT event_id, count(*) AS n FROM alert_docs GROUP BY event_id)
SELECT event_id, scooter_id, ts - to_microseconds(us % 1000) AS ts, anomaly_type, fault_code,
    if(n IS NULL, 'telemetry', 'both') AS origin, coalesce(n, 0) AS copies_before
FROM readings LEFT JOIN copies USING (event_id) WHERE is_anomaly
UNION ALL
SELECT event_id, scooter_id, "timestamp", anomaly_type, fault_code, 'index', n
FROM alert_rows JOIN copies USING (event_id) ANTI JOIN telemetry USING (event_id) WHERE is_anomaly
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY us, scooter_id, anomaly_type,
    fault_code) = 1
