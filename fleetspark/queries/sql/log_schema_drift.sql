WITH objects AS (
    SELECT file_name, doc, MAP {
        'event_id': 'string', 'scooter_id': 'string', 'timestamp': 'string', 'lat': 'number',
        'lon': 'number', 'location': 'object', 'speed_kmh': 'number', 'battery_pct': 'number',
        'odometer_km': 'number', 'trip_id': 'string', 'gps_valid': 'boolean',
        'fault_code': 'string', 'anomaly_type': 'string'
    } AS own
    FROM logged WHERE doc IS NOT NULL
),
fields AS (
    SELECT file_name, field_name, own[field_name] AS own_kind,
        lower(json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))) AS found
    FROM (SELECT *, unnest(list_distinct(json_keys(doc) || map_keys(own))) AS field_name
        FROM objects)
)
SELECT file_name, field_name,
    CASE WHEN found IS NULL THEN 'missing' WHEN found = 'varchar' THEN 'string'
        WHEN found IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE found END AS json_kind,
    count(*) AS line_count, own_kind IS NOT NULL AND json_kind IN ('null', own_kind) AS expected
FROM fields GROUP BY file_name, field_name, json_kind, own_kind
