-- The ten highest rated businesses.
WITH rated AS (
    SELECT business_id AS b_id, name, city,
           CASE WHEN stars SIMILAR TO '-?\d+(\.\d+)?' THEN stars::DOUBLE END AS star,
           CASE WHEN review_count SIMILAR TO '\d{1,18}'
                THEN review_count::BIGINT END AS review_count
    FROM raw_business
)
SELECT row_number() OVER (ORDER BY star DESC, review_count DESC NULLS LAST, b_id)::INTEGER AS rank,
       rated.*
FROM rated
WHERE star IS NOT NULL
QUALIFY rank <= 10
