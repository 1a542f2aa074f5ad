SELECT if(day < '2025-09-29', 'cold', 'hot') AS tier, day AS event_date, count(*) AS row_count,
    count(DISTINCT scooter_id) AS vehicles, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings GROUP BY day
