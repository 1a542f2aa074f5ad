SELECT day AS report_date, count(*) AS readings, count(*) FILTER (late) AS late_readings,
    count(DISTINCT trip_id) FILTER (late) AS late_trips,
    count(DISTINCT trip_id) - count(DISTINCT trip_id) FILTER (NOT late) AS unseen_trips,
    max(epoch_us(ingested_at) - us) FILTER (late) // 1000000 AS max_delay_seconds,
    late_trips > 0 AS needs_rerun
FROM readings GROUP BY day HAVING late_readings > 0
