-- Each business's rating after ten alternating fits of the offsets.
WITH RECURSIVE ratings AS (
    SELECT user_id, business_id, stars, avg(stars) OVER () AS mean
    FROM (SELECT DISTINCT * FROM raw_review)
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5
), fits AS (
    SELECT 0 AS iteration, *, 0::DOUBLE AS business_offset, 0::DOUBLE AS user_offset FROM ratings
    UNION ALL
    SELECT *, sum(stars - mean - business_offset) OVER (PARTITION BY user_id)
              / (count(*) OVER (PARTITION BY user_id) + 5)
    FROM (SELECT iteration + 1, user_id, business_id, stars, mean,
                 sum(stars - mean - user_offset) OVER (PARTITION BY business_id)
                 / (count(*) OVER (PARTITION BY business_id) + 5) AS business_offset
          FROM fits
          WHERE iteration < 10)
)
SELECT business_id, count(*) AS n_reviews, avg(stars) AS avg_stars,
       any_value(mean + business_offset) AS adjusted_stars
FROM fits
WHERE iteration = 10
GROUP BY business_id
