SELECT day AS event_date, n AS readings, a AS anomalies,
    ((20000 * a + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS share_pct,
    (share_pct - 4)::DECIMAL(5, 2) AS gap_pct,
    ((20000 * sum(a) OVER w + sum(n) OVER w) // (2 * sum(n) OVER w) * 0.01)::DECIMAL(5, 2)
        AS running_share_pct
FROM (SELECT day, count(*) AS n, count(*) FILTER (is_anomaly) AS a FROM readings GROUP BY day)
WINDOW w AS (ORDER BY day)
