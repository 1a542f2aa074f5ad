SELECT range_minutes,
    to_timestamp(us // 1000000 // interval_seconds * interval_seconds) AS bucket_start,
    interval_seconds, count(*) AS alerts
FROM alert_rows
JOIN (VALUES (15, 30), (60, 300), (1440, 1800), (10080, 43200), (43200, 86400))
    ranges (range_minutes, interval_seconds) ON age_us BETWEEN 0
        AND range_minutes::BIGINT * 60000000
GROUP BY ALL
