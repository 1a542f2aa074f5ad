SELECT *, (gps_loss, flag, position_state) IN ((true, 'false', 'none'), (false, 'true', 'valid'))
    AS consistent
FROM (
    SELECT anomaly_type IS NOT DISTINCT FROM 'gps_loss' AS gps_loss,
        coalesce(gps_valid::VARCHAR, 'null') AS flag,
        CASE WHEN lat IS NULL AND lon IS NULL THEN 'none'
            WHEN lat IS NULL OR lon IS NULL THEN 'half'
            WHEN located THEN 'valid' ELSE 'out_of_range' END AS position_state,
        count(*) AS readings, count(DISTINCT scooter_id) AS vehicles
    FROM readings GROUP BY ALL
)
