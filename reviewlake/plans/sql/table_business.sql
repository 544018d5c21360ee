-- The business table. CSV cannot tell an empty string from null.
WITH landed AS (SELECT nullif(COLUMNS(*), '') FROM raw_business)
SELECT * EXCLUDE attributes RENAME (business_id AS b_id, stars AS star),
       string_split(categories, ',')[1] AS category_1,
       string_split(categories, ',')[2] AS category_2,
       string_split(categories, ',')[3] AS category_3
FROM landed
