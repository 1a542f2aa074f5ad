SELECT anomaly_type, count(*) AS readings, count(*) FILTER (bad) AS violations,
    count(DISTINCT scooter_id) FILTER (bad) AS violating_vehicles,
    min(event_id) FILTER (bad) AS example_event_id
FROM (SELECT *, (anomaly_type IS NULL) <> (fault_code IS NULL) AS bad FROM telemetry)
GROUP BY anomaly_type
