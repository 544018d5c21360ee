-- The businesses that list 'Restaurants' anywhere.
SELECT * EXCLUDE attributes RENAME (business_id AS b_id, stars AS star),
       string_split(categories, ',')[1] AS category_1,
       string_split(categories, ',')[2] AS category_2,
       string_split(categories, ',')[3] AS category_3
FROM raw_business
WHERE regexp_matches(categories, '(^|,) *Restaurants *(,|$)')
