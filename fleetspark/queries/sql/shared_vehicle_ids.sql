WITH places AS (
    SELECT scooter_id, to_timestamp(us // 300000000 * 300) AS bucket, grid_lat, grid_lon
    FROM readings WHERE located GROUP BY ALL HAVING count(*) >= 2
)
SELECT scooter_id, count(DISTINCT bucket) AS conflicts, min(bucket) AS first_conflict,
    max(bucket) AS last_conflict
FROM places a JOIN places b USING (scooter_id, bucket)
WHERE a.grid_lat - b.grid_lat > 0.1 OR a.grid_lon - b.grid_lon > 0.1 GROUP BY scooter_id
