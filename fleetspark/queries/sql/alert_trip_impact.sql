WITH hits AS (
    SELECT trip_id, scooter_id, anomaly_type, min(us) AS hit_us
    FROM alert_rows WHERE is_anomaly AND us IS NOT NULL GROUP BY ALL
)
SELECT anomaly_type, count(*) AS trips_hit,
    count(*) FILTER (epoch_us(ended_at) - hit_us BETWEEN 0 AND 60000000) AS trips_cut_short,
    sum(revenue_tl)::DECIMAL(20, 2) AS revenue_tl
FROM hits JOIN whole_trips USING (trip_id, scooter_id) GROUP BY anomaly_type
