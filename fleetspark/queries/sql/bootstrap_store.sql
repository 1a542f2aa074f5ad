SELECT table_name, make_timestamp(us)::DATE AS row_date, count(*) AS row_count
FROM (
    SELECT 'telemetry' AS table_name, epoch_us(ts) AS us FROM telemetry
    UNION ALL SELECT 'alerts', epoch_us("timestamp") FROM alert_docs
    UNION ALL SELECT 'trips', epoch_us(started_at) FROM stored_trips
    UNION ALL SELECT 'daily_hotspots', epoch_us(report_date) FROM stored_hotspots
    UNION ALL SELECT 'daily_revenue', epoch_us(report_date) FROM stored_revenue
)
GROUP BY ALL
