-- The hundred users with the most tips and reviews of known businesses.
WITH written AS (
    SELECT user_id, true AS is_review FROM raw_review SEMI JOIN raw_business USING (business_id)
    UNION ALL SELECT user_id, false FROM raw_tip
)
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INTEGER AS rank, user_id, name,
       count(*) FILTER (is_review) AS n_reviews, count(*) FILTER (NOT is_review) AS n_tips
FROM raw_user JOIN written USING (user_id)
GROUP BY user_id, name
QUALIFY rank <= 100
