-- The businesses with real types, and the columns that could not be read.
WITH numbers AS (
    SELECT b AS raw,
           CASE WHEN latitude SIMILAR TO '-?\d+(\.\d+)?' THEN latitude::DOUBLE END AS north,
           CASE WHEN longitude SIMILAR TO '-?\d+(\.\d+)?' THEN longitude::DOUBLE END AS east,
           CASE WHEN stars SIMILAR TO '-?\d+(\.\d+)?' THEN stars::DOUBLE END AS rating,
           CASE WHEN review_count SIMILAR TO '\d{1,18}'
                THEN review_count::BIGINT END AS n
    FROM raw_business b
)
SELECT raw.business_id AS b_id, raw.name AS name,
       CASE WHEN abs(north) <= 90 THEN north END AS latitude,
       CASE WHEN abs(east) <= 180 THEN east END AS longitude,
       CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS star,
       n AS review_count,
       CASE raw.is_open WHEN '1' THEN true WHEN '0' THEN false END AS is_open,
       concat_ws(',',
           CASE WHEN raw.latitude IS NOT NULL AND latitude IS NULL THEN 'latitude' END,
           CASE WHEN raw.longitude IS NOT NULL AND longitude IS NULL THEN 'longitude' END,
           CASE WHEN raw.stars IS NOT NULL AND star IS NULL THEN 'star' END,
           CASE WHEN raw.review_count IS NOT NULL AND n IS NULL THEN 'review_count' END,
           CASE WHEN raw.is_open IS NOT NULL AND is_open IS NULL THEN 'is_open' END
       ) AS invalid_columns
FROM numbers
