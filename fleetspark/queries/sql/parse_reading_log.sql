SELECT file_name, raw_line, parsed, doc ->> 'event_id' AS event_id,
    doc ->> 'scooter_id' AS scooter_id, ts,
    (doc ->> 'lat')::DOUBLE AS lat, (doc ->> 'lon')::DOUBLE AS lon,
    (doc ->> '$.location.lat')::DOUBLE AS location_lat,
    (doc ->> '$.location.lon')::DOUBLE AS location_lon,
    (doc ->> 'speed_kmh')::DOUBLE AS speed_kmh, (doc ->> 'battery_pct')::DOUBLE AS battery_pct,
    (doc ->> 'odometer_km')::DOUBLE AS odometer_km, doc ->> 'trip_id' AS trip_id,
    (doc ->> 'gps_valid')::BOOLEAN AS gps_valid, doc ->> 'fault_code' AS fault_code,
    doc ->> 'anomaly_type' AS anomaly_type
FROM typed_lines
