WITH counts AS (
    SELECT to_timestamp((us // 60000000 - back) * 60) AS window_start, anomaly_type, count(*) AS n
    FROM (SELECT *, unnest(range(15)) AS back FROM alert_rows)
    WHERE us IS NOT NULL AND anomaly_type IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, anomaly_type) AS place
    FROM counts
)
SELECT window_start, place::INT AS type_rank, anomaly_type, n AS alerts,
    ((20000 * n + sum(n) OVER w) // (2 * sum(n) OVER w) * 0.01)::DECIMAL(5, 2) AS share_pct
FROM ranked WHERE place <= 5 WINDOW w AS (PARTITION BY window_start)
