-- The review table after 2018 and 2019 are reloaded with next month's businesses.
WITH dated AS (
    SELECT review_id, business_id,
           CASE WHEN try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
                THEN left(date, 4) ELSE 'unknown' END AS review_year
    FROM raw_review
)
SELECT dated.*, name FROM dated JOIN raw_business USING (business_id)
WHERE review_year NOT IN ('2018', '2019')
UNION ALL
SELECT dated.*, name FROM dated JOIN raw_business_next USING (business_id)
WHERE review_year IN ('2018', '2019')
