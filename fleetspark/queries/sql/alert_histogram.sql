SELECT to_timestamp(us // 30000000 * 30) AS bucket_start, count(*) AS alerts
FROM alert_rows WHERE us IS NOT NULL GROUP BY ALL
