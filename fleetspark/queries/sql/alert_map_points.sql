SELECT event_id, scooter_id, "timestamp" AS ts, anomaly_type, location.lat AS lat,
    location.lon AS lon, floor(map_x * 4096)::INT AS tile_x, floor(map_y * 4096)::INT AS tile_y
FROM alert_rows WHERE in_viewport AND age_us BETWEEN 0 AND 7 * 86400000000
