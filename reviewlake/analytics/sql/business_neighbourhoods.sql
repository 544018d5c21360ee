-- Density clusters of businesses, by comparing all pairs.
WITH RECURSIVE places AS (
    SELECT business_id AS b_id,
           try_cast(latitude AS DOUBLE) AS north, try_cast(longitude AS DOUBLE) AS east
    FROM raw_business
    WHERE latitude SIMILAR TO '-?\d+(\.\d+)?' AND abs(north) <= 90
      AND longitude SIMILAR TO '-?\d+(\.\d+)?' AND abs(east) <= 180
), pairs AS MATERIALIZED (
    SELECT a.b_id, b.b_id AS other,
           2 * 6371000 * asin(sqrt(least(1,
               sin(radians(b.north - a.north) / 2) ^ 2 + cos(radians(a.north))
               * cos(radians(b.north)) * sin(radians(b.east - a.east) / 2) ^ 2
           ))) AS distance_m
    FROM places a JOIN places b ON a.b_id <> b.b_id
    WHERE distance_m <= 200
), cores AS (
    SELECT b_id FROM pairs GROUP BY b_id HAVING count(*) >= 4
), reached(origin, b_id) AS (
    SELECT b_id, b_id FROM cores
    UNION
    SELECT origin, other FROM reached JOIN cores USING (b_id) JOIN pairs USING (b_id)
)
SELECT b_id,
       CASE WHEN b_id IN (FROM cores) THEN 'core'
            WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(origin) AS neighbourhood_id
FROM places LEFT JOIN reached USING (b_id)
GROUP BY b_id
