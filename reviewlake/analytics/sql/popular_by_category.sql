-- The ten most reviewed businesses of every category.
WITH listed AS (
    SELECT DISTINCT trim(piece, ' ') AS category, business_id AS b_id, name,
           CASE WHEN review_count SIMILAR TO '\d{1,18}'
                THEN review_count::BIGINT END AS review_count
    FROM raw_business, unnest(string_split(categories, ',')) AS pieces(piece)
    WHERE category <> ''
)
SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY review_count DESC NULLS LAST, b_id
       )::INTEGER AS rank,
       b_id, name, review_count
FROM listed
QUALIFY rank <= 10
