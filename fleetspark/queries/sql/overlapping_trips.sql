WITH trips AS (FROM stored_trips WHERE ended_at > started_at)
SELECT a.trip_id, a.scooter_id, a.started_at, a.ended_at, a.revenue_tl, count(*) AS overlap_count
FROM trips a JOIN trips b ON a.scooter_id = b.scooter_id AND a.trip_id <> b.trip_id
    AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL
