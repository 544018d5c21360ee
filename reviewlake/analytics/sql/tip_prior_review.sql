-- Each tip with its writer's latest review of the business at the time.
WITH tips AS (
    SELECT row_number() OVER () AS tip_number, *,
           CASE WHEN try_cast(date AS TIMESTAMP_S)::VARCHAR = date
                THEN try_cast(date AS TIMESTAMP) END AS moment
    FROM raw_tip
), reviews AS (
    SELECT *, try_cast(date AS TIMESTAMP) AS moment FROM raw_review
    WHERE try_cast(date AS TIMESTAMP_S)::VARCHAR = date
)
SELECT t.user_id, t.business_id, t.date, t.text, review_id, stars,
       date_diff('second', r.moment, t.moment) AS seconds_after
FROM tips t
LEFT JOIN reviews r
       ON r.user_id = t.user_id AND r.business_id = t.business_id AND r.moment <= t.moment
QUALIFY row_number() OVER (PARTITION BY tip_number ORDER BY r.moment DESC, review_id) = 1
