WITH journeys AS (
    SELECT first(grid_lat ORDER BY ts, event_id) AS from_lat,
        first(grid_lon ORDER BY ts, event_id) AS from_lon,
        last(grid_lat ORDER BY ts, event_id) AS to_lat,
        last(grid_lon ORDER BY ts, event_id) AS to_lon, (max(us) - min(us)) / 1e6 AS elapsed
    FROM riding WHERE located GROUP BY trip_id, scooter_id HAVING count(*) >= 2
),
flows AS (
    SELECT from_lat, from_lon, to_lat, to_lon, count(*) AS trips, median(elapsed) AS median_seconds
    FROM journeys GROUP BY ALL
)
SELECT f.*, coalesce(r.trips, 0) AS reverse_trips
FROM flows f LEFT JOIN flows r
    ON (r.from_lat, r.from_lon, r.to_lat, r.to_lon) = (f.to_lat, f.to_lon, f.from_lat, f.from_lon)
