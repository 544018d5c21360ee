-- What the lake holds about each business after next month's delivery.
SELECT business_id AS b_id, nullif(b.name, '') AS name, nullif(stars, '') AS star,
       coalesce(list_contains(string_split(categories, ',')[1:3], 'Restaurants'), false)
           AS in_business_rest,
       coalesce(n, 0) AS n_reviews,
       CASE WHEN n > 0 THEN nullif(b.name, '') END AS name_in_reviews
FROM raw_business_next b
LEFT JOIN (SELECT business_id, count(*) AS n FROM raw_review GROUP BY ALL) USING (business_id)
