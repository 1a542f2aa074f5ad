WITH starts AS (
    FROM riding WHERE located
    QUALIFY row_number() OVER (PARTITION BY trip_id, scooter_id ORDER BY ts, event_id) = 1
),
demands AS (
    SELECT trip_id, scooter_id, first(ride_count ORDER BY report_date DESC) AS rides
    FROM starts JOIN stored_hotspots USING (grid_lat, grid_lon) WHERE report_date < day GROUP BY ALL
)
SELECT trip_id, scooter_id, revenue_tl AS base_fare_tl, coalesce(rides, 0) AS demand,
    (1 + if(demand > 0, ceil(50 * demand::BIGINT / (demand::BIGINT + 40)),
        0)::INT * 0.01)::DECIMAL(4, 2)
        AS multiplier,
    round(revenue_tl * multiplier, 2)::DECIMAL(14, 2) AS priced_fare_tl
FROM whole_trips LEFT JOIN demands USING (trip_id, scooter_id)
