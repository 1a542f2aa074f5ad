SELECT stage, table_name, row_date, count(*) AS row_count, sum(value)::DECIMAL(24, 3) AS value_sum
FROM (
    SELECT 'telemetry' AS table_name, ts::DATE AS row_date, speed_kmh::DECIMAL(24, 3) AS value,
        if(ingested_at < TIMESTAMPTZ '2025-10-05 00:00:00+00', NULL, 'after') AS only_at
    FROM telemetry
    UNION ALL SELECT 'alerts', "timestamp"::DATE, NULL, NULL FROM alert_docs
    UNION ALL SELECT 'trips', started_at::DATE, revenue_tl, NULL FROM stored_trips
    UNION ALL SELECT 'daily_hotspots', report_date, total_km, NULL FROM stored_hotspots
    UNION ALL SELECT 'daily_revenue', report_date, total_revenue_tl,
        if(report_date IN (SELECT day FROM dated_trips), 'before', NULL) FROM stored_revenue
    UNION ALL SELECT 'daily_revenue', day, sum(revenue_tl)::DECIMAL(12, 2), 'after'
    FROM dated_trips GROUP BY day
), (VALUES ('before'), ('after')) stages(stage)
WHERE coalesce(only_at, stage) = stage
GROUP BY ALL
