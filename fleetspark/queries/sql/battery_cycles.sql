WITH steps AS (
    SELECT *, battery_pct - lag(battery_pct) OVER (PARTITION BY scooter_id ORDER BY ts, event_id)
        AS rise
    FROM telemetry
    WHERE battery_pct BETWEEN 0 AND 100 AND anomaly_type IS DISTINCT FROM 'critical_battery'
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (rise >= 20) OVER (PARTITION BY scooter_id ORDER BY ts, event_id)
        AS cycle_no
    FROM steps
)
SELECT scooter_id, cycle_no, min(ts) AS started_at, max(ts) AS ended_at,
    first(battery_pct ORDER BY ts, event_id) AS start_pct,
    last(battery_pct ORDER BY ts, event_id) AS end_pct, count(DISTINCT trip_id) AS trips,
    (max(odometer_km) - min(odometer_km))::DECIMAL(12, 3) AS km,
    if(start_pct > end_pct, km::DOUBLE / (start_pct - end_pct), NULL) AS km_per_pct
FROM numbered GROUP BY scooter_id, cycle_no
