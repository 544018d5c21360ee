-- The facts by kind, business, user and day, without the keys, whose values are free.
WITH visits AS (
    SELECT business_id, trim(unnest(string_split(date, ',')), ' ') AS item FROM raw_checkin
), facts AS (
    SELECT 'review' AS fact, business_id, user_id, date FROM (SELECT DISTINCT * FROM raw_review)
    UNION ALL SELECT 'tip', business_id, user_id, date FROM raw_tip
    UNION ALL SELECT 'visit', business_id, NULL, item FROM visits
              WHERE length(item) = 19 AND try_cast(item AS TIMESTAMP)::VARCHAR = item
)
SELECT fact, b.business_id AS b_id, u.user_id,
       CASE WHEN try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
            THEN try_cast(left(date, 10) AS DATE) END AS day,
       b.name AS business_name, u.name AS user_name, count(*) AS n_facts
FROM facts
LEFT JOIN raw_business b ON b.business_id = facts.business_id
LEFT JOIN raw_user u ON u.user_id = facts.user_id
GROUP BY ALL
