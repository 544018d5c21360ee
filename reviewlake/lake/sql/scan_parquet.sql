-- The business extract, unchanged.
SELECT * FROM raw_business
