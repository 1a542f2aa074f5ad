WITH steps AS (
    SELECT *, us - lag(us) OVER (PARTITION BY scooter_id, anomaly_type ORDER BY us) AS gap
    FROM alert_rows WHERE is_anomaly AND scooter_id IS NOT NULL AND us IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000)
        OVER (PARTITION BY scooter_id, anomaly_type ORDER BY us) AS episode
    FROM steps
)
SELECT scooter_id, anomaly_type, min("timestamp") AS first_at, max("timestamp") AS last_at,
    count(*) AS documents, count(DISTINCT event_id) AS distinct_events
FROM numbered GROUP BY scooter_id, anomaly_type, episode
