WITH
-- Telemetry with its UTC day, its time in microseconds and, if it is located, its grid cell.
readings AS (
    SELECT *,
        make_timestamp(epoch_us(ts))::DATE AS day,
        epoch_us(ts) AS us,
        coalesce(regexp_matches(anomaly_type, '[^ \t\n\v\f\r]'), false) AS is_anomaly,
        coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false) AS located,
        if(located, lat, NULL)::VARCHAR::DECIMAL(26, 22) AS exact_lat,
        if(located, lon, NULL)::VARCHAR::DECIMAL(26, 22) AS exact_lon,
        (round(exact_lat * 200) * 0.005)::DECIMAL(8, 5) AS grid_lat,
        (round(exact_lon * 200) * 0.005)::DECIMAL(8, 5) AS grid_lon,
        coalesce(epoch_us(ingested_at) >= epoch_us(day + INTERVAL 26 HOUR), false) AS late
    FROM telemetry
),
riding AS (SELECT * FROM readings WHERE trip_id IS NOT NULL),
alert_rows AS (
    SELECT *,
        epoch_us("timestamp") AS us,
        coalesce(regexp_matches(anomaly_type, '[^ \t\n\v\f\r]'), false) AS is_anomaly,
        coalesce(abs(location.lat) <= 90 AND abs(location.lon) <= 180, false) AS located,
        (if(located, location.lon, NULL) + 180) / 360 AS map_x,
        (1 - asinh(tan(radians(if(located, location.lat, NULL)))) / pi()) / 2 AS map_y,
        location.lat BETWEEN 40.9799 AND 41.11247
            AND location.lon BETWEEN 28.82813 AND 29.0918 AS in_viewport,
        epoch_us(TIMESTAMP '2025-10-05 17:00:10') - us AS age_us
    FROM alert_docs
),
whole_trips AS (
    SELECT trip_id, scooter_id, min(ts) AS started_at, max(ts) AS ended_at,
        (max(odometer_km) - min(odometer_km))::DECIMAL(12, 3) AS distance_km,
        ((max(us) - min(us) + 300000) // 600000 * 0.01)::DECIMAL(14, 2) AS duration_min,
        round(5 + 3.5 * coalesce(distance_km, 0), 2)::DECIMAL(12, 2) AS revenue_tl
    FROM riding GROUP BY trip_id, scooter_id
),
fragments AS (
    SELECT day AS report_date, trip_id, scooter_id, min(ts) AS started_at, max(ts) AS ended_at,
        (max(odometer_km) - min(odometer_km))::DECIMAL(12, 3) AS distance_km,
        ((max(us) - min(us) + 300000) // 600000 * 0.01)::DECIMAL(14, 2) AS duration_min,
        round(5 + 3.5 * coalesce(distance_km, 0), 2)::DECIMAL(12, 2) AS revenue_tl
    FROM riding GROUP BY day, trip_id, scooter_id
),
billable AS (
    SELECT * FROM fragments
    QUALIFY count(*) OVER (PARTITION BY report_date, trip_id) = 1
        AND revenue_tl < 1000000 AND coalesce(distance_km, 0) < 10000000
),
booked_revenue AS (
    SELECT report_date, count(*) AS total_trips, sum(distance_km)::DECIMAL(20, 3) AS total_km,
        sum(revenue_tl)::DECIMAL(20, 2) AS total_revenue_tl,
        (((2000 * total_km)::HUGEINT + count(distance_km)) // nullif(2 * count(distance_km), 0)
            * 0.001)::DECIMAL(12, 3) AS avg_trip_km
    FROM (FROM billable QUALIFY report_date = min(report_date) OVER (PARTITION BY trip_id))
    GROUP BY report_date
),
hotspots AS (
    SELECT day AS report_date, grid_lat, grid_lon, count(DISTINCT trip_id) AS ride_count,
        (sign(sum(speed_kmh)) * ((abs(sum(speed_kmh) * 100)::BIGINT + 180) // 360)
            * 0.001)::DECIMAL(12, 3) AS total_km
    FROM riding WHERE located GROUP BY day, grid_lat, grid_lon
),
-- The two stored tables after the nightly run for 2025-10-05.
merged_trips AS (
    SELECT trip_id, coalesce(s.scooter_id, b.scooter_id) AS scooter_id,
        if(s.trip_id IS NULL, b.started_at, s.started_at) AS started_at,
        if(b.trip_id IS NULL, s.ended_at, b.ended_at) AS ended_at,
        if(b.trip_id IS NULL, s.distance_km, b.distance_km)::DECIMAL(10, 3) AS distance_km,
        if(b.trip_id IS NULL, s.duration_min, b.duration_min)::DECIMAL(8, 2) AS duration_min,
        if(b.trip_id IS NULL, s.revenue_tl, b.revenue_tl)::DECIMAL(8, 2) AS revenue_tl,
        if(s.trip_id IS NULL, TIMESTAMPTZ '2025-10-06 02:00:00+00', s.created_at) AS created_at
    FROM stored_trips s FULL JOIN (FROM billable WHERE report_date = '2025-10-05') b USING (trip_id)
),
merged_hotspots AS (
    SELECT report_date, grid_lat, grid_lon, ride_count::INT AS ride_count, total_km
    FROM (
        SELECT *, 1 AS priority FROM hotspots WHERE report_date = '2025-10-05'
        UNION ALL SELECT *, 2 FROM stored_hotspots
    )
    QUALIFY priority = min(priority) OVER (PARTITION BY report_date, grid_lat, grid_lon)
),
dated_trips AS (
    SELECT *, make_timestamp(epoch_us(started_at))::DATE AS day
    FROM stored_trips WHERE started_at IS NOT NULL
),
device_violations AS (
    SELECT arrival_id, name AS column_name, reason
    FROM (
        SELECT arrival_id, unnest([
            {name: 'event_id', reason: 'missing', broken: event_id IS NULL},
            ('scooter_id', 'missing', scooter_id IS NULL),
            ('timestamp', 'missing', "timestamp" IS NULL),
            ('event_id', 'not_uuid', NOT regexp_full_match(event_id, uuid)),
            ('trip_id', 'not_uuid', NOT regexp_full_match(trip_id, uuid)),
            ('scooter_id', 'too_long', length(scooter_id) > 16),
            ('fault_code', 'too_long', length(fault_code) > 32),
            ('anomaly_type', 'too_long', length(anomaly_type) > 32),
            ('speed_kmh', 'out_of_range', abs(speed_kmh) >= 9999.995),
            ('battery_pct', 'out_of_range', abs(battery_pct) >= 999.995),
            ('odometer_km', 'out_of_range', abs(odometer_km) >= 9999999.9995),
            ('lat', 'out_of_range', gps_valid IS NOT false AND NOT isfinite(lat)),
            ('lon', 'out_of_range', gps_valid IS NOT false AND NOT isfinite(lon))
        ], recursive := true)
        FROM (
            SELECT *, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}' AS uuid
            FROM device_readings
        )
    )
    WHERE broken
),
accepted_readings AS (
    SELECT arrival_id, lower(event_id) AS event_id, scooter_id, "timestamp",
        if(gps_valid IS false, NULL,
            coalesce(try_cast(lat::VARCHAR AS DECIMAL(30, 6))::VARCHAR::DOUBLE, lat)) AS lat,
        if(gps_valid IS false, NULL,
            coalesce(try_cast(lon::VARCHAR AS DECIMAL(30, 6))::VARCHAR::DOUBLE, lon)) AS lon,
        try_cast(speed_kmh::VARCHAR AS DECIMAL(6, 2)) AS speed_kmh,
        try_cast(battery_pct::VARCHAR AS DECIMAL(5, 2)) AS battery_pct,
        try_cast(odometer_km::VARCHAR AS DECIMAL(10, 3)) AS odometer_km,
        lower(trip_id) AS trip_id, gps_valid, fault_code, anomaly_type
    FROM device_readings ANTI JOIN device_violations USING (arrival_id)
),
new_device_readings AS (
    SELECT * EXCLUDE (arrival_id) RENAME ("timestamp" AS ts)
    FROM accepted_readings ANTI JOIN telemetry USING (event_id)
    QUALIFY arrival_id = min(arrival_id) OVER (PARTITION BY event_id)
),
-- Log lines; doc is null unless the line is one JSON object.
logged AS (
    SELECT *, NOT regexp_matches(raw_line, '[^ \t\n\v\f\r]') AS blank,
        if(json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{'), raw_line, NULL)::JSON
            AS doc,
        if(json_type(doc, 'event_id') = 'VARCHAR', lower(doc ->> 'event_id'), NULL) AS id,
        if(json_type(doc, 'anomaly_type') = 'VARCHAR', doc ->> 'anomaly_type', NULL) AS anomaly,
        coalesce(regexp_matches(anomaly, '[^ \t\n\v\f\r]'), false) AS is_anomaly
    FROM log_lines
),
typed_lines AS (
    SELECT file_name, line_no, raw_line, parsed,
        if(parsed, doc, NULL) AS doc, if(parsed, ts, NULL) AS ts
    FROM (
        SELECT *,
            if(regexp_full_match(doc ->> 'timestamp',
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'),
                try_cast(doc ->> 'timestamp' AS TIMESTAMPTZ), NULL) AS ts,
            doc IS NOT NULL
                AND (ts IS NOT NULL OR (doc ->> 'timestamp') IS NULL)
                AND list_has_all(['NULL', 'VARCHAR'], json_type(doc,
                    ['$.event_id', '$.scooter_id', '$.trip_id', '$.fault_code', '$.anomaly_type']))
                AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(doc,
                    ['$.lat', '$.lon', '$.location.lat', '$.location.lon', '$.speed_kmh',
                     '$.battery_pct', '$.odometer_km']))
                AND coalesce(json_type(doc, '$.location'), 'NULL') IN ('NULL', 'OBJECT')
                AND coalesce(json_type(doc, '$.gps_valid'), 'NULL') IN ('NULL', 'BOOLEAN') AS parsed
        FROM logged WHERE NOT blank
    )
),
routed_alerts AS (
    WITH lines AS (
        SELECT chunk_id, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS body
        FROM (SELECT chunk_id, string_split_regex(chunk_text, '\r?\n') AS parts FROM log_chunks)
    ),
    objects AS (
        SELECT *, if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS doc
        FROM lines
    )
    SELECT chunk_id, line_no, coalesce(doc ->> 'event_id', '') AS event_id,
        coalesce(doc ->> 'fault_code', '') AS fault_code, doc ->> 'anomaly_type' AS anomaly_type, body
    FROM objects WHERE regexp_matches(anomaly_type, '[^ \t\n\v\f\r]')
)
