WITH steps AS (
    SELECT trip_id, scooter_id, odometer_km - lag(odometer_km) OVER w AS km,
        (km * 1000)::BIGINT * 1000000 BETWEEN 0 AND 100000000 + 20 * (us - lag(us) OVER w) AS sound
    FROM riding WHERE odometer_km IS NOT NULL
    WINDOW w AS (PARTITION BY trip_id, scooter_id ORDER BY ts, event_id)
)
SELECT trip_id, scooter_id, count(*) FILTER (NOT sound) AS glitches, distance_km AS billed_km,
    least(coalesce(sum(km) FILTER (sound), 0), distance_km)::DECIMAL(12, 3) AS fair_km,
    (revenue_tl - round(5 + 3.5 * fair_km, 2))::DECIMAL(12, 2) AS refund_tl
FROM steps JOIN whole_trips USING (trip_id, scooter_id)
GROUP BY trip_id, scooter_id, distance_km, revenue_tl HAVING glitches > 0
