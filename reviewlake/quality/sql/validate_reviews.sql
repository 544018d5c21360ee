-- The reviews that break a rule, with all their reasons.
WITH checked AS (
    SELECT review_id, concat_ws(',',
        CASE WHEN b.business_id IS NULL THEN 'business' END,
        CASE WHEN u.user_id IS NULL THEN 'user' END,
        CASE WHEN (r.stars BETWEEN 1 AND 5) IS NOT TRUE THEN 'stars' END,
        CASE WHEN r.useful < 0 OR r.funny < 0 OR r.cool < 0 THEN 'votes' END,
        CASE WHEN coalesce(trim(text, ' '), '') = '' THEN 'text' END,
        CASE WHEN (try_cast(date AS TIMESTAMP_S)::VARCHAR = date) IS NOT TRUE THEN 'date' END
    ) AS reasons
    FROM raw_review r
    LEFT JOIN raw_business b ON r.business_id = b.business_id
    LEFT JOIN raw_user u ON r.user_id = u.user_id
)
SELECT review_id, reasons, count(*) AS n_copies FROM checked WHERE reasons <> '' GROUP BY ALL
