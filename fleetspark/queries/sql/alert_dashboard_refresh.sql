WITH recent AS (FROM alert_rows WHERE age_us BETWEEN 0 AND 900000000),
leaders AS (
    SELECT anomaly_type, count(*) AS n FROM recent WHERE anomaly_type IS NOT NULL
    GROUP BY ALL ORDER BY n DESC, anomaly_type LIMIT 5
)
SELECT 'timeline' AS panel,
    strftime(make_timestamp(us - us % 30000000), '%Y-%m-%d %H:%M:%S') AS label,
    count(*) AS alerts, NULL::DECIMAL(5, 2) AS share_pct
FROM recent GROUP BY label
UNION ALL
SELECT 'types', anomaly_type, n,
    ((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) * 0.01)::DECIMAL(5, 2)
FROM leaders
UNION ALL
SELECT 'map', concat_ws('/', 12, floor(map_x * 4096)::INT, floor(map_y * 4096)::INT) AS tile,
    count(*), NULL
FROM recent WHERE in_viewport GROUP BY tile
