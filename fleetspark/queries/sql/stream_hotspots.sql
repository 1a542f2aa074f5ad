SELECT to_timestamp(us // 3600000000 * 3600) AS hour_start, grid_lat, grid_lon,
    count(DISTINCT trip_id) AS ride_count,
    (sign(sum(speed_kmh)) * ((abs(sum(speed_kmh) * 100)::BIGINT + 180) // 360)
        * 0.001)::DECIMAL(12, 3) AS total_km
FROM riding WHERE located GROUP BY ALL
