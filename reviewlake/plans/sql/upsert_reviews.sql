-- The newest version of every review.
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, update_id
FROM (FROM raw_review UNION ALL BY NAME FROM review_updates)
QUALIFY row_number() OVER (
    PARTITION BY review_id ORDER BY received_at DESC NULLS LAST, update_id DESC
) = 1
