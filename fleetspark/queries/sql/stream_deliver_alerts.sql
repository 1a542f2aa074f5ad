SELECT chunk_id, line_no, body, if(strlen(body) > 500, 'rejected', 'delivered') AS status,
    if(strlen(body) > 500, 413, 201) AS http_status,
    if(strlen(body) > 500, 0, count(*) OVER (PARTITION BY body)) AS service_copies
FROM routed_alerts
