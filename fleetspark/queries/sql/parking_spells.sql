WITH steps AS (
    SELECT *, count(trip_id) OVER w AS rides_before, lead(ts) OVER w AS next_ts
    FROM telemetry WINDOW w AS (PARTITION BY scooter_id ORDER BY ts, event_id)
)
SELECT scooter_id, row_number() OVER (PARTITION BY scooter_id ORDER BY rides_before) AS spell_no,
    count(*) AS readings, min(ts) AS parked_from,
    last(next_ts ORDER BY ts, event_id) AS parked_until,
    ((epoch_us(parked_until) - epoch_us(parked_from)) * 0.000001)::DECIMAL(20, 6) AS parked_seconds,
    (any_value(battery_pct ORDER BY ts, event_id)
        - any_value(battery_pct ORDER BY ts DESC, event_id DESC))::DECIMAL(6, 2) AS battery_lost_pct
FROM steps WHERE trip_id IS NULL GROUP BY scooter_id, rides_before
