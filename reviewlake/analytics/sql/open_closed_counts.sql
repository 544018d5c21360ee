-- The number of open and closed businesses, smallest group first.
SELECT row_number() OVER (ORDER BY count(*), is_open NULLS LAST) AS rank, is_open, count(*) AS count
FROM raw_business
GROUP BY is_open
