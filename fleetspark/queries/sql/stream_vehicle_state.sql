SELECT scooter_id, count(*) AS readings, max(ts) AS last_seen,
    last(trip_id ORDER BY ts, event_id) AS trip_id,
    any_value(battery_pct ORDER BY ts DESC, event_id DESC) AS battery_pct,
    last(lat ORDER BY ts, event_id) FILTER (located) AS lat,
    last(lon ORDER BY ts, event_id) FILTER (located) AS lon, max(ts) FILTER (located) AS fix_ts,
    last(anomaly_type ORDER BY ts, event_id) FILTER (is_anomaly) AS last_anomaly_type,
    max(ts) FILTER (is_anomaly) AS last_anomaly_ts
FROM readings GROUP BY scooter_id
