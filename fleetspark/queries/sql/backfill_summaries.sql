WITH trips AS (
    SELECT min(report_date) AS first_day, arg_max(revenue_tl, report_date) AS fare
    FROM billable GROUP BY trip_id
)
SELECT report_date, coalesce(total_trips, 0) AS total_trips, total_km, total_revenue_tl,
    avg_trip_km,
    (SELECT sum(fare) FROM trips WHERE first_day = d.report_date)::DECIMAL(20, 2)
        AS trips_table_revenue_tl,
    (SELECT count(*) FROM hotspots h WHERE h.report_date = d.report_date) AS hotspot_cells
FROM (SELECT DISTINCT report_date FROM fragments) d LEFT JOIN booked_revenue USING (report_date)
