-- The report of the job for tips, check-ins and users.
SELECT *, CASE WHEN n_rows > 0 THEN 'SUCCESS' ELSE 'FAIL' END AS status
FROM (
    SELECT 'tip' AS table_name, 6 AS n_columns, count(*) AS n_rows FROM raw_tip
    UNION ALL SELECT 'checkin', 6, count(*) FROM raw_checkin
    UNION ALL SELECT 'user', 15, count(*) FROM raw_user
)
