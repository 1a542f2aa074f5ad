WITH neighbours AS (
    SELECT *, lag(fix IGNORE NULLS) OVER w AS a, lead(fix IGNORE NULLS) OVER w AS b
    FROM (SELECT *, if(located, {us: us, lat: lat, lon: lon}, NULL) AS fix FROM riding)
    WINDOW w AS (PARTITION BY trip_id, scooter_id ORDER BY ts, event_id)
)
SELECT event_id, trip_id, scooter_id, ts,
    ['none', 'carried', 'interpolated'][1 + (a IS NOT NULL)::INT + (b IS NOT NULL)::INT] AS method,
    if(b.us > a.us, a.lat + (b.lat - a.lat) * (us - a.us) / (b.us - a.us), coalesce(a.lat, b.lat))
        AS est_lat,
    if(b.us > a.us, a.lon + (b.lon - a.lon) * (us - a.us) / (b.us - a.us), coalesce(a.lon, b.lon))
        AS est_lon
FROM neighbours WHERE NOT located
