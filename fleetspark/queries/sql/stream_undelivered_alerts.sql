SELECT event_id, scooter_id, ts, anomaly_type FROM readings r
WHERE is_anomaly AND NOT EXISTS (
    FROM alert_rows a WHERE a.event_id = r.event_id AND abs(a.us - r.us) <= 1000000
)
