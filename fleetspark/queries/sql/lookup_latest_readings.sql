WITH entries AS (
    SELECT unnest(['scooter_id', 'trip_id', 'fault_code', 'anomaly_type']) AS field_name,
        unnest([scooter_id, trip_id, fault_code, anomaly_type]) AS field_value,
        event_id, scooter_id, ts
    FROM telemetry
)
SELECT field_name, field_value, (row_number() OVER (w ORDER BY ts DESC, event_id))::INT AS hit_no,
    event_id, scooter_id, ts, count(*) OVER w AS matches
FROM entries WHERE field_value IS NOT NULL
WINDOW w AS (PARTITION BY field_name, field_value) QUALIFY hit_no <= 10
