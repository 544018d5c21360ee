-- Each review of a known business once, with the business's name.
SELECT DISTINCT r.*, b.name FROM raw_review r JOIN raw_business b USING (business_id)
