SELECT a.event_id, a.scooter_id, a."timestamp" AS alert_ts, r.event_id AS fix_event_id,
    r.ts AS fix_ts, r.lat, r.lon, ((a.us - r.us) * 0.000001)::DECIMAL(20, 6) AS fix_age_seconds
FROM alert_rows a LEFT JOIN (FROM readings WHERE located) r
    ON r.scooter_id = a.scooter_id AND r.us <= a.us
WHERE a.location IS NULL AND a.event_id IS NOT NULL AND a.scooter_id IS NOT NULL
    AND a.us IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY a.event_id, a.scooter_id, a.us ORDER BY r.us DESC, r.event_id DESC
) = 1
