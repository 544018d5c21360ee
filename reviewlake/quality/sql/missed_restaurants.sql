-- The businesses that list 'Restaurants' but are not in the restaurant table.
SELECT business_id AS b_id, name, categories,
       CASE WHEN regexp_matches(categories, '^([^,]*,){0,2} *Restaurants *(,|$)')
            THEN 'spacing' ELSE 'position' END AS reason
FROM raw_business
WHERE regexp_matches(categories, '(^|,) *Restaurants *(,|$)')
  AND NOT list_contains(string_split(categories, ',')[1:3], 'Restaurants')
