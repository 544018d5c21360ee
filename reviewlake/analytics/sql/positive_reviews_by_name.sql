-- All business names by their number of reviews above three stars.
SELECT row_number() OVER (ORDER BY count(*) DESC, name NULLS LAST) AS rank, name, count(*) AS count
FROM raw_review r JOIN raw_business USING (business_id)
WHERE r.stars > 3 AND NOT isnan(r.stars)
GROUP BY name
