-- The businesses that have a NaN, and in which columns.
WITH business AS (
    SELECT * EXCLUDE attributes RENAME (business_id AS b_id, stars AS star),
           string_split(categories, ',')[1] AS category_1,
           string_split(categories, ',')[2] AS category_2,
           string_split(categories, ',')[3] AS category_3
    FROM raw_business
), flags AS (
    SELECT b_id AS id,
           CASE WHEN lower(trim(COLUMNS(*), ' ')) = 'nan' THEN alias(COLUMNS(*)) END
    FROM business
)
SELECT * FROM (SELECT id AS b_id, concat_ws(',', *COLUMNS(* EXCLUDE id)) AS nan_columns FROM flags)
WHERE nan_columns <> ''
