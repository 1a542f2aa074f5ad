SELECT * EXCLUDE (ingested_at), false AS is_new FROM telemetry
UNION ALL SELECT *, true FROM new_device_readings
