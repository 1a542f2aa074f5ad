WITH counts AS (
    SELECT zoom, floor(map_x * 2 ** zoom)::INT AS tile_x, floor(map_y * 2 ** zoom)::INT AS tile_y,
        anomaly_type, count(*) AS n
    FROM (SELECT *, unnest(range(25))::INT AS zoom FROM alert_rows)
    WHERE located AND abs(location.lat) <= 85.05 AND location.lon < 180 GROUP BY ALL
)
SELECT zoom, tile_x, tile_y, sum(n)::BIGINT AS alerts,
    first(anomaly_type ORDER BY anomaly_type IS NULL, n DESC, anomaly_type) AS top_anomaly_type
FROM counts GROUP BY ALL
