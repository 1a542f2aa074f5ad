SELECT lower(doc ->> 'event_id') AS event_id, doc ->> 'scooter_id' AS scooter_id,
    ts - to_microseconds(epoch_us(ts) % 1000) AS doc_time,
    (doc ->> '$.location.lat')::DOUBLE AS location_lat,
    (doc ->> '$.location.lon')::DOUBLE AS location_lon,
    (doc ->> 'lat')::DOUBLE AS lat, (doc ->> 'lon')::DOUBLE AS lon,
    (doc ->> 'speed_kmh')::FLOAT AS speed_kmh, (doc ->> 'battery_pct')::FLOAT AS battery_pct,
    (doc ->> 'odometer_km')::FLOAT AS odometer_km, doc ->> 'trip_id' AS trip_id,
    (doc ->> 'gps_valid')::BOOLEAN AS gps_valid, doc ->> 'fault_code' AS fault_code,
    doc ->> 'anomaly_type' AS anomaly_type
FROM typed_lines
WHERE regexp_matches(anomaly_type, '[^ \t\n\v\f\r]') AND regexp_matches(event_id, '[^ \t\n\v\f\r]')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_name, line_no) = 1
