-- The number of NaN values in each column of the business table.
WITH business AS (
    SELECT * EXCLUDE attributes RENAME (business_id AS b_id, stars AS star),
           string_split(categories, ',')[1] AS category_1,
           string_split(categories, ',')[2] AS category_2,
           string_split(categories, ',')[3] AS category_3
    FROM raw_business
)
SELECT count(CASE WHEN lower(trim(COLUMNS(*), ' ')) = 'nan' THEN 1 END) FROM business
