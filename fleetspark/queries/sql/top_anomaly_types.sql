SELECT (row_number() OVER (ORDER BY n DESC, anomaly_type))::INT AS type_rank, anomaly_type,
    n AS alerts,
    ((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) * 0.01)::DECIMAL(5, 2) AS share_pct
FROM (
    SELECT anomaly_type, count(*) AS n FROM alert_docs WHERE anomaly_type IS NOT NULL
    GROUP BY ALL ORDER BY n DESC, anomaly_type LIMIT 5
)
