SELECT report_date, grid_lat, grid_lon, h.ride_count::INT AS ride_count, h.total_km,
    s.ride_count AS old_ride_count, s.total_km AS old_total_km,
    CASE WHEN s.report_date IS NULL THEN 'insert'
        WHEN s.ride_count = h.ride_count AND s.total_km IS NOT DISTINCT FROM h.total_km THEN 'same'
        ELSE 'update' END AS change_type
FROM hotspots h LEFT JOIN stored_hotspots s USING (report_date, grid_lat, grid_lon)
WHERE report_date IN (
    SELECT day FROM riding
    WHERE located AND late AND ingested_at >= TIMESTAMPTZ '2025-09-29 02:00:00+00'
)
