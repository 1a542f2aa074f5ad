SELECT id AS event_id, file_name, line_no, anomaly AS anomaly_type, raw_line AS body
FROM logged WHERE is_anomaly AND regexp_matches(id, '[^ \t\n\v\f\r]')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) = 1
