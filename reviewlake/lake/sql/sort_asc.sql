-- The spellings of cities, rarest first.
SELECT city, count(*) AS count FROM raw_business GROUP BY ALL ORDER BY count, city NULLS LAST
