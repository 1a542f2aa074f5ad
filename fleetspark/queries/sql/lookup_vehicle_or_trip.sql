SELECT field_name, field_value,
    row_number() OVER (PARTITION BY field_name, field_value ORDER BY ts DESC, event_id) AS hit_no,
    * EXCLUDE (field_name, field_value)
FROM (
    SELECT 'scooter_id' AS field_name, scooter_id AS field_value, *
    FROM telemetry WHERE scooter_id IN ('SC0007', 'SC0000')
    UNION ALL
    SELECT 'trip_id', trip_id, * FROM telemetry WHERE trip_id = (
        SELECT trip_id FROM riding WHERE scooter_id = 'SC0007' ORDER BY ts DESC, event_id LIMIT 1)
)
