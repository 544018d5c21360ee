-- The category lists with exactly 'Restaurants' among their first three pieces.
SELECT business_id AS b_id, categories,
       string_split(categories, ',')[1] AS category_1,
       string_split(categories, ',')[2] AS category_2,
       string_split(categories, ',')[3] AS category_3
FROM raw_business
WHERE 'Restaurants' IN (category_1, category_2, category_3)
