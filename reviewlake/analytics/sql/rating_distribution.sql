-- The number of businesses per rating, most frequent first.
SELECT row_number() OVER (ORDER BY count(*) DESC, stars NULLS LAST) AS rank,
       stars AS star, count(*) AS count
FROM raw_business
GROUP BY stars
