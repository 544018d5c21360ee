-- The first category pieces, most frequent first.
SELECT string_split(categories, ',')[1] AS category_1, count(*) AS count
FROM raw_business
GROUP BY ALL
ORDER BY count DESC, category_1 NULLS LAST
