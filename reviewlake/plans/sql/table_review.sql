-- The reviews of known businesses, with the name that the business has in CSV.
SELECT r.*, nullif(b.name, '') AS name
FROM raw_review r JOIN raw_business b USING (business_id)
