-- The review rows of known businesses that have more than three stars.
SELECT review_id, business_id, name, r.stars
FROM raw_review r JOIN raw_business USING (business_id)
WHERE r.stars > 3 AND NOT isnan(r.stars)
