-- The review rows of known businesses, with the business's name.
SELECT review_id, business_id, name, r.stars
FROM raw_review r JOIN raw_business USING (business_id)
