WITH per_day AS (
    SELECT "timestamp"::DATE AS event_date, count(*) AS logged,
        count(*) FILTER (regexp_matches(anomaly_type, '[^ \t\n\v\f\r]')) AS indexed
    FROM accepted_readings GROUP BY ALL
), added AS (
    SELECT ts::DATE AS event_date, count(*) AS inserted FROM new_device_readings GROUP BY ALL
), fares AS (
    SELECT round(5 + 3.5 * coalesce(max(odometer_km) - min(odometer_km), 0), 2) AS fare
    FROM (FROM telemetry UNION ALL BY NAME FROM new_device_readings)
    WHERE ts::DATE = '2025-10-06' AND trip_id IS NOT NULL
    GROUP BY trip_id HAVING count(DISTINCT scooter_id) = 1 AND fare < 1000000
), billed AS (
    SELECT DATE '2025-10-06' AS event_date, nullif(count(*), 0) AS total_trips,
        sum(fare)::DECIMAL(20, 2) AS revenue_tl
    FROM fares
)
SELECT event_date, logged, coalesce(inserted, 0) AS inserted, indexed, total_trips, revenue_tl
FROM per_day LEFT JOIN added USING (event_date) LEFT JOIN billed USING (event_date)
