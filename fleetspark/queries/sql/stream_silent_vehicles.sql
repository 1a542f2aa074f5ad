SELECT event_id, scooter_id, trip_id, ts AS silent_from, resumed_at
FROM (
    SELECT *, lead(ts) OVER (PARTITION BY scooter_id ORDER BY ts, event_id) AS resumed_at,
        max(ts) OVER () AS clock
    FROM readings
)
WHERE trip_id IS NOT NULL AND epoch_us(coalesce(resumed_at, clock)) - us > 120000000
