WITH trips AS (FROM stored_trips WHERE ended_at > started_at),
starts AS (
    SELECT a.trip_id, a.started_at, count(*) AS under_way
    FROM trips a JOIN trips b ON b.started_at <= a.started_at AND a.started_at < b.ended_at
    GROUP BY ALL
)
SELECT to_timestamp(epoch_us(started_at) // 3600000000 * 3600) AS hour_start,
    count(*) AS trips_started, max(under_way) AS peak_trips,
    first(started_at ORDER BY under_way DESC, started_at) AS peak_at
FROM starts GROUP BY hour_start
