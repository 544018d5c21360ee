-- Next month's businesses and nothing of this month's.
SELECT * FROM raw_business_next
