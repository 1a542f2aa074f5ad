WITH RECURSIVE spots AS (
    SELECT *, row_number() OVER (ORDER BY y, x) AS id
    FROM (
        SELECT round(exact_lat, 4)::DECIMAL(7, 4) AS y, round(exact_lon, 4)::DECIMAL(7, 4) AS x,
            count(*) AS n
        FROM readings WHERE located AND anomaly_type = 'topple' GROUP BY ALL
    )
),
links AS (
    SELECT a.id AS here, b.id AS there, b.n FROM spots a JOIN spots b
        ON b.y BETWEEN a.y - 0.0004 AND a.y + 0.0004
    WHERE (a.y - b.y) * (a.y - b.y) + (a.x - b.x) * (a.x - b.x) <= 0.00000016
),
cores AS (SELECT here AS id FROM links GROUP BY here HAVING sum(n) >= 5),
to_cores AS (SELECT here, there FROM links JOIN cores ON id = there),
reachable (id, other) AS (
    FROM to_cores UNION SELECT id, there FROM reachable JOIN to_cores ON here = other
)
SELECT s.y AS spot_lat, s.x AS spot_lon, s.n AS topples, s.id IN (FROM cores) AS is_core,
    r.y AS cluster_lat, r.x AS cluster_lon
FROM spots s LEFT JOIN (SELECT id, min(other) AS root FROM reachable GROUP BY id) USING (id)
LEFT JOIN spots r ON r.id = root
