-- The number and mean length of each business's reviews and tips.
WITH texts AS (
    SELECT business_id, true AS is_review, text
    FROM raw_review SEMI JOIN raw_business USING (business_id)
    UNION ALL SELECT business_id, false, text FROM raw_tip WHERE business_id IS NOT NULL
)
SELECT business_id,
       count(*) FILTER (is_review) AS n_reviews,
       count(*) FILTER (NOT is_review) AS n_tips,
       avg(length(text)) FILTER (is_review) AS avg_review_length,
       avg(length(text)) FILTER (NOT is_review) AS avg_tip_length
FROM texts
GROUP BY ALL
