SELECT event_id,
    CASE WHEN is_anomaly IS NULL THEN 'unknown' WHEN NOT is_anomaly THEN 'not_anomalous'
        WHEN n IS NULL THEN 'missing' ELSE 'duplicated' END AS status,
    coalesce(n, 0) AS documents
FROM readings FULL JOIN (SELECT event_id, count(*) AS n FROM alert_docs GROUP BY ALL)
    USING (event_id)
WHERE coalesce(n, 0) <> coalesce(is_anomaly, false)::INT
