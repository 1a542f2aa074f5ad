SELECT scooter_id, to_timestamp(us // 300000000 * 300) AS bucket_start, count(*) AS readings,
    count(trip_id) AS riding_readings, count(*) FILTER (is_anomaly) AS anomalies,
    avg(speed_kmh::DOUBLE) AS mean_speed_kmh, max(speed_kmh) AS max_speed_kmh,
    any_value(battery_pct ORDER BY ts DESC, event_id DESC) AS last_battery_pct,
    any_value(odometer_km ORDER BY ts DESC, event_id DESC) AS last_odometer_km,
    last(lat ORDER BY ts, event_id) FILTER (located) AS last_lat,
    last(lon ORDER BY ts, event_id) FILTER (located) AS last_lon
FROM readings GROUP BY ALL
