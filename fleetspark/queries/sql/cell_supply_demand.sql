WITH marked AS (
    SELECT *, to_timestamp(us // 3600000000 * 3600) AS hour_start,
        lag(ts) OVER w IS NULL AS is_first, lead(ts) OVER w IS NULL AS is_last
    FROM readings WHERE located WINDOW w AS (PARTITION BY trip_id, scooter_id ORDER BY ts, event_id)
),
cell_hours AS (
    SELECT grid_lat, grid_lon, hour_start, day, count(trip_id) FILTER (is_first) AS pickups,
        count(trip_id) FILTER (is_last) AS dropoffs,
        count(DISTINCT scooter_id) FILTER (trip_id IS NULL) AS parked_vehicles
    FROM marked GROUP BY ALL
)
SELECT * EXCLUDE (day),
    (sum(dropoffs - pickups) OVER (PARTITION BY grid_lat, grid_lon, day
        ORDER BY hour_start))::BIGINT
        AS net_inflow
FROM cell_hours WHERE pickups + dropoffs + parked_vehicles > 0
