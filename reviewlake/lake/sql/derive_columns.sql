-- The raw businesses with their first three category pieces.
SELECT *,
       string_split(categories, ',')[1] AS category_1,
       string_split(categories, ',')[2] AS category_2,
       string_split(categories, ',')[3] AS category_3
FROM raw_business
