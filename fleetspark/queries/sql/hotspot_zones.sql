WITH RECURSIVE busy AS (
    SELECT *, row_number() OVER (ORDER BY report_date, grid_lat, grid_lon) AS id FROM hotspots
    QUALIFY ride_count >= avg(ride_count) OVER (PARTITION BY report_date)
),
links AS (
    SELECT a.id AS here, b.id AS there FROM busy a JOIN busy b USING (report_date)
    WHERE abs(a.grid_lat - b.grid_lat) <= 0.005 AND abs(a.grid_lon - b.grid_lon) <= 0.005
),
reachable (id, other) AS (
    SELECT id, id FROM busy UNION SELECT id, there FROM reachable JOIN links ON here = other
),
zoned AS (FROM busy JOIN (SELECT id, min(other) AS root FROM reachable GROUP BY id) USING (id)),
zones AS (
    SELECT root, count(DISTINCT id) AS zone_cells, count(DISTINCT trip_id) AS zone_rides
    FROM zoned JOIN riding USING (grid_lat, grid_lon) WHERE day = report_date GROUP BY root
)
SELECT z.report_date, z.grid_lat, z.grid_lon, z.ride_count, r.grid_lat AS zone_lat,
    r.grid_lon AS zone_lon, zone_cells, zone_rides
FROM zoned z JOIN zones USING (root) JOIN busy r ON r.id = root
