-- Close pairs with nearly equal names, by comparing all pairs.
WITH listings AS (
    SELECT business_id AS b_id, regexp_replace(lower(name), '[^\p{L}0-9]', '', 'g') AS plain,
           try_cast(latitude AS DOUBLE) AS north, try_cast(longitude AS DOUBLE) AS east
    FROM raw_business
    WHERE plain <> ''
      AND latitude SIMILAR TO '-?\d+(\.\d+)?' AND abs(north) <= 90
      AND longitude SIMILAR TO '-?\d+(\.\d+)?' AND abs(east) <= 180
), pairs AS (
    SELECT a.b_id AS b_id_a, b.b_id AS b_id_b, a.plain AS name_a, b.plain AS name_b,
           2 * 6371000 * asin(sqrt(least(1,
               sin(radians(b.north - a.north) / 2) ^ 2 + cos(radians(a.north))
               * cos(radians(b.north)) * sin(radians(b.east - a.east) / 2) ^ 2
           ))) AS distance_m
    FROM listings a JOIN listings b ON a.b_id < b.b_id
    WHERE distance_m <= 100
), spelled AS (
    -- DuckDB counts edits in bytes, so each pair's letters are mapped to ASCII first.
    SELECT *, array_to_string(list_distinct(string_split(name_a || name_b, '')), '') AS letters,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS codes
    FROM pairs
)
SELECT b_id_a, b_id_b,
       levenshtein(translate(name_a, letters, codes), translate(name_b, letters, codes))::INTEGER
           AS name_edits,
       distance_m
FROM spelled
WHERE name_edits <= 2
