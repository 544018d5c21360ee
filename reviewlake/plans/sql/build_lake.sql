-- The report of a whole build.
SELECT *, CASE WHEN n_rows > 0 THEN 'SUCCESS' ELSE 'FAIL' END AS status
FROM (
    SELECT 'business' AS table_name, 16 AS n_columns, count(*) AS n_rows FROM raw_business
    UNION ALL SELECT 'business_rest', 16, count(*) FROM raw_business
              WHERE list_contains(string_split(categories, ',')[1:3], 'Restaurants')
    UNION ALL SELECT 'review', 10, count(*) FROM raw_review JOIN raw_business USING (business_id)
    UNION ALL SELECT 'tip', 6, count(*) FROM raw_tip
    UNION ALL SELECT 'checkin', 6, count(*) FROM raw_checkin
    UNION ALL SELECT 'user', 15, count(*) FROM raw_user
)
