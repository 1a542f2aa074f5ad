WITH faults AS (FROM readings WHERE anomaly_type = 'motor_fault'),
starts AS (
    FROM faults
    QUALIFY coalesce(us - lag(us) OVER (PARTITION BY scooter_id ORDER BY us) > 600000000, true)
),
gaps AS (
    SELECT scooter_id, (us - lag(us) OVER (PARTITION BY scooter_id ORDER BY us)) / 3.6e9 AS gap
    FROM starts
),
vehicles AS (
    SELECT v AS scooter_id,
        (SELECT coalesce(sum(distance_km), 0) FROM whole_trips WHERE scooter_id = v)::DECIMAL(20, 3)
            AS ridden_km,
        (SELECT count(*) FROM faults WHERE scooter_id = v) AS motor_faults,
        (SELECT count(*) FROM starts WHERE scooter_id = v) AS breakdowns
    FROM (SELECT DISTINCT scooter_id AS v FROM telemetry)
)
SELECT *, ridden_km::DOUBLE / nullif(breakdowns, 0) AS km_per_breakdown,
    (SELECT median(gap) FROM gaps WHERE scooter_id = v.scooter_id) AS median_hours_between,
    (SELECT fault_code FROM faults WHERE scooter_id = v.scooter_id AND fault_code IS NOT NULL
        GROUP BY fault_code ORDER BY count(*) DESC, fault_code LIMIT 1) AS top_fault_code
FROM vehicles v
