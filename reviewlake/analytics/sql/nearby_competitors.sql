-- The open restaurants within 500 m of each one, by comparing all pairs.
WITH places AS (
    SELECT business_id AS b_id,
           CASE WHEN stars SIMILAR TO '-?\d+(\.\d+)?' THEN stars::DOUBLE END AS star,
           try_cast(latitude AS DOUBLE) AS north, try_cast(longitude AS DOUBLE) AS east
    FROM raw_business
    WHERE is_open = '1' AND regexp_matches(categories, '(^|,) *Restaurants *(,|$)')
      AND latitude SIMILAR TO '-?\d+(\.\d+)?' AND abs(north) <= 90
      AND longitude SIMILAR TO '-?\d+(\.\d+)?' AND abs(east) <= 180
), pairs AS (
    SELECT a.b_id, b.star > a.star AS is_better,
           2 * 6371000 * asin(sqrt(least(1,
               sin(radians(b.north - a.north) / 2) ^ 2 + cos(radians(a.north))
               * cos(radians(b.north)) * sin(radians(b.east - a.east) / 2) ^ 2
           ))) AS distance_m
    FROM places a JOIN places b ON a.b_id <> b.b_id
    WHERE distance_m <= 500
)
SELECT b_id, count(distance_m) AS n_competitors, count(*) FILTER (is_better) AS n_better,
       min(distance_m) AS nearest_m
FROM places LEFT JOIN pairs USING (b_id)
GROUP BY b_id
