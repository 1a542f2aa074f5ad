WITH ranked AS (
    SELECT *, (row_number() OVER (
        PARTITION BY report_date ORDER BY ride_count DESC, grid_lat, grid_lon))::INT AS cell_rank
    FROM hotspots
)
SELECT t.report_date, t.cell_rank, t.grid_lat, t.grid_lon, t.ride_count,
    coalesce(y.ride_count, 0) AS previous_ride_count, y.cell_rank AS previous_rank
FROM ranked t LEFT JOIN ranked y
    ON y.report_date = t.report_date - 1 AND y.grid_lat = t.grid_lat AND y.grid_lon = t.grid_lon
WHERE t.cell_rank <= 10
