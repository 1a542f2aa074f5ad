SELECT w.*, s.revenue_tl AS billed_tl,
    (w.revenue_tl - coalesce(s.revenue_tl, 0))::DECIMAL(12, 2) AS adjustment_tl
FROM whole_trips w LEFT JOIN stored_trips s USING (trip_id, scooter_id)
