-- The ten best restaurants of every city.
WITH restaurants AS (
    SELECT lower(trim(state, ' ')) AS state, lower(trim(city, ' ')) AS city,
           business_id AS b_id, name,
           CASE WHEN stars SIMILAR TO '-?\d+(\.\d+)?' THEN stars::DOUBLE END AS star,
           CASE WHEN review_count SIMILAR TO '\d{1,18}'
                THEN review_count::BIGINT END AS review_count
    FROM raw_business
    WHERE regexp_matches(categories, '(^|,) *Restaurants *(,|$)')
      AND state IS NOT NULL AND city IS NOT NULL
)
SELECT state, city,
       row_number() OVER (
           PARTITION BY state, city
           ORDER BY star DESC NULLS LAST, review_count DESC NULLS LAST, b_id
       )::INTEGER AS rank,
       b_id, name, star, review_count
FROM restaurants
QUALIFY rank <= 10
