SELECT event_id, scooter_id, ts - to_microseconds(us % 1000) AS doc_time,
    if(located AND gps_valid IS NOT false, lat, NULL) AS location_lat,
    if(located AND gps_valid IS NOT false, lon, NULL) AS location_lon,
    lat, lon, speed_kmh::VARCHAR::FLOAT AS speed_kmh, battery_pct::VARCHAR::FLOAT AS battery_pct,
    odometer_km::VARCHAR::FLOAT AS odometer_km, trip_id, gps_valid, fault_code, anomaly_type,
    is_anomaly AS is_alert
FROM readings
