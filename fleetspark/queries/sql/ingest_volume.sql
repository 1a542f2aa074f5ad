SELECT make_timestamp(epoch_us(ingested_at))::DATE AS ingest_date, count(*) AS records,
    count(DISTINCT scooter_id) AS vehicles, min(ingested_at) AS first_at,
    max(ingested_at) AS last_at,
    records / nullif((epoch_us(last_at) - epoch_us(first_at)) / 6e7, 0) AS records_per_minute,
    max(in_minute) FILTER (ingested_at IS NOT NULL) AS peak_minute_records
FROM (
    SELECT *, count(*) OVER (PARTITION BY epoch_us(ingested_at) // 60000000) AS in_minute
    FROM telemetry
)
GROUP BY ingest_date
