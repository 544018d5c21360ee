-- The businesses that differ between two deliveries.
WITH old_cells AS (
    FROM raw_business UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE business_id)))
), new_cells AS (
    FROM raw_business_next
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE business_id)))
), changed AS (
    SELECT business_id, string_agg(field, ',' ORDER BY field) AS changed_columns
    FROM old_cells o JOIN new_cells n USING (business_id, field)
    WHERE o.value IS DISTINCT FROM n.value
    GROUP BY ALL
)
SELECT business_id, 'changed' AS change_type, changed_columns, name
FROM changed JOIN raw_business_next USING (business_id)
UNION ALL
SELECT business_id, 'added', NULL, name
FROM raw_business_next ANTI JOIN raw_business USING (business_id)
UNION ALL
SELECT business_id, 'removed', NULL, name
FROM raw_business ANTI JOIN raw_business_next USING (business_id)
