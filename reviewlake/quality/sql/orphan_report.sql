-- The null and unmatched references to businesses and users.
WITH refs AS (
    SELECT 'raw_review' AS table_name, 'business_id' AS column_name, business_id AS id
    FROM raw_review
    UNION ALL SELECT 'raw_review', 'user_id', user_id FROM raw_review
    UNION ALL SELECT 'raw_tip', 'business_id', business_id FROM raw_tip
    UNION ALL SELECT 'raw_tip', 'user_id', user_id FROM raw_tip
    UNION ALL SELECT 'raw_checkin', 'business_id', business_id FROM raw_checkin
), checked AS (
    SELECT *, id IS NULL AS is_null,
           CASE column_name WHEN 'user_id' THEN id NOT IN (SELECT user_id FROM raw_user)
                ELSE id NOT IN (SELECT business_id FROM raw_business) END AS is_orphan
    FROM refs
)
SELECT table_name, column_name, count(is_null) AS n_rows, count(*) FILTER (is_null) AS n_null,
       count(id) FILTER (is_orphan) AS n_orphans,
       count(DISTINCT id) FILTER (is_orphan) AS n_orphan_ids
FROM (VALUES ('raw_review', 'business_id'), ('raw_review', 'user_id'), ('raw_tip', 'business_id'),
             ('raw_tip', 'user_id'), ('raw_checkin', 'business_id')) wanted(table_name, column_name)
LEFT JOIN checked USING (table_name, column_name)
GROUP BY ALL
