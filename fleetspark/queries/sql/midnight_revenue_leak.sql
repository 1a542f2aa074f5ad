SELECT report_date AS start_date, count(*) AS crossing_trips,
    sum(coalesce(f.distance_km, 0))::DECIMAL(20, 3) AS booked_km,
    sum(coalesce(w.distance_km, 0))::DECIMAL(20, 3) AS whole_km,
    sum(f.revenue_tl)::DECIMAL(20, 2) AS booked_tl, sum(w.revenue_tl)::DECIMAL(20, 2) AS whole_tl,
    (whole_tl - booked_tl)::DECIMAL(20, 2) AS lost_tl
FROM whole_trips w JOIN fragments f USING (trip_id, scooter_id, started_at)
WHERE f.ended_at < w.ended_at GROUP BY report_date
