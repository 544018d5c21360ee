-- Tips and reviews by one user about one business within a week.
WITH tips AS (
    SELECT user_id, business_id, try_cast(date AS TIMESTAMP) AS tip_time, text AS tip_text
    FROM raw_tip
    WHERE try_cast(date AS TIMESTAMP_S)::VARCHAR = date
), reviews AS (
    SELECT user_id, business_id, review_id, try_cast(date AS TIMESTAMP) AS review_time, stars
    FROM raw_review
    WHERE try_cast(date AS TIMESTAMP_S)::VARCHAR = date
)
SELECT * FROM tips JOIN reviews USING (user_id, business_id)
WHERE abs(date_diff('second', tip_time, review_time)) <= 604800
