-- The raw businesses with their id and rating renamed.
SELECT * RENAME (business_id AS b_id, stars AS star) FROM raw_business
