WITH figures AS (
    SELECT count(*) AS records,
        records / nullif((epoch_us(max(ingested_at)) - epoch_us(min(ingested_at))) / 6e7, 0)
            AS records_per_minute,
        count(*) FILTER (is_anomaly) AS anomalies,
        anomalies / nullif(records, 0) AS anomaly_share,
        (SELECT count(*) FROM alert_docs) AS alert_documents,
        (SELECT count(*) FROM alert_docs) - anomalies AS routing_gap,
        count(*) FILTER (event_id IS NULL OR scooter_id IS NULL OR ts IS NULL
            OR speed_kmh IS NULL OR battery_pct IS NULL) AS incomplete,
        count(*) FILTER ((anomaly_type IS NULL) <> (fault_code IS NULL)) AS fault_mismatches,
        records - count(*) FILTER (if(anomaly_type = 'gps_loss',
            NOT gps_valid AND lat IS NULL AND lon IS NULL, gps_valid AND located)) AS geo_violations
    FROM readings
)
SELECT metric, value,
    if(metric IN ('routing_gap', 'incomplete', 'fault_mismatches', 'geo_violations'), value = 0,
        NULL)
        AS passed
FROM (SELECT COLUMNS(*)::DOUBLE FROM figures)
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
