-- The reviews of the businesses that list 'Shopping' anywhere.
SELECT r.*, b.name
FROM raw_review r JOIN raw_business b USING (business_id)
WHERE regexp_matches(categories, '(^|,) *Shopping *(,|$)')
