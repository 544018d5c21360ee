-- The twenty most frequent ratings.
SELECT row_number() OVER (ORDER BY count(*) DESC, stars NULLS LAST)::INTEGER AS rank,
       stars AS star, count(*) AS count
FROM raw_business
GROUP BY stars
QUALIFY rank <= 20
