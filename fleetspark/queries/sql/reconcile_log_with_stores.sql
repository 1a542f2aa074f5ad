SELECT file_name, count(*) AS total_lines, count(*) FILTER (blank) AS blank_lines,
    count(id) AS records, total_lines - blank_lines - records AS bad_lines,
    count(DISTINCT id) AS distinct_events,
    count(DISTINCT id) FILTER (in_table IS NOT true) AS not_stored,
    count(DISTINCT id) FILTER (is_anomaly) AS alert_events,
    count(DISTINCT id) FILTER (is_anomaly AND in_index IS NOT true) AS not_indexed
FROM (
    SELECT *, id IN (SELECT lower(event_id) FROM telemetry) AS in_table,
        id IN (SELECT lower(event_id) FROM alert_docs) AS in_index
    FROM logged
)
GROUP BY file_name
