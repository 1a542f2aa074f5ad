SELECT
    if(regexp_matches(concat(doc ->> 'anomaly_type', doc ->> 'fault_code'), '[^ \t\n\v\f\r]'),
        'alerts', 'telemetry') AS route,
    if(route = 'alerts', 'application/json', NULL) AS mime_type,
    coalesce(doc ->> 'event_id', '') AS event_id, raw_line AS body
FROM logged WHERE doc IS NOT NULL
