WITH vehicles AS (
    SELECT scooter_id, max(ts) AS last_seen, last(trip_id ORDER BY ts, event_id) AS trip,
        last(battery_pct ORDER BY ts, event_id) FILTER (battery_pct BETWEEN 0 AND 100) AS charge,
        last(grid_lat ORDER BY ts, event_id) FILTER (located) AS y,
        last(grid_lon ORDER BY ts, event_id) FILTER (located) AS x
    FROM readings GROUP BY scooter_id
)
SELECT scooter_id, charge AS battery_pct, last_seen, y AS grid_lat, x AS grid_lon,
    (row_number() OVER (PARTITION BY y, x ORDER BY charge, scooter_id))::INT AS pickup_order
FROM vehicles WHERE trip IS NULL AND charge < 20
