-- The number of rows of each raw dataset.
SELECT 'review' AS dataset, count(*) AS n_rows FROM raw_review
UNION ALL SELECT 'user', count(*) FROM raw_user
UNION ALL SELECT 'business', count(*) FROM raw_business
UNION ALL SELECT 'checkin', count(*) FROM raw_checkin
UNION ALL SELECT 'tip', count(*) FROM raw_tip
