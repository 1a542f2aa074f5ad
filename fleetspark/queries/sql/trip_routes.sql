WITH legs AS (
    SELECT *, coalesce(lag(lat) OVER w, lat) AS lat0, coalesce(lag(lon) OVER w, lon) AS lon0
    FROM riding WHERE located WINDOW w AS (PARTITION BY trip_id, scooter_id ORDER BY ts, event_id)
)
SELECT trip_id, scooter_id, count(*) AS points,
    first(lat ORDER BY ts, event_id) AS start_lat, first(lon ORDER BY ts, event_id) AS start_lon,
    last(lat ORDER BY ts, event_id) AS end_lat, last(lon ORDER BY ts, event_id) AS end_lon,
    sum(2 * 6371 * asin(least(1, sqrt(sin(radians(lat - lat0) / 2) ** 2
        + cos(radians(lat)) * cos(radians(lat0)) * sin(radians(lon - lon0) / 2) ** 2))))
            AS route_km,
    2 * 6371 * asin(least(1, sqrt(sin(radians(end_lat - start_lat) / 2) ** 2
        + cos(radians(end_lat)) * cos(radians(start_lat))
        * sin(radians(end_lon - start_lon) / 2) ** 2))) AS straight_km,
    any_value(distance_km) AS odometer_km
FROM legs JOIN whole_trips USING (trip_id, scooter_id) GROUP BY trip_id, scooter_id
