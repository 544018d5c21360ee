-- The days with five reviews or more and five times the mean of the 30 days before.
WITH daily AS (
    SELECT business_id, try_cast(left(date, 10) AS DATE) AS review_day, count(*) AS n_reviews,
           avg(stars) FILTER (stars BETWEEN 1 AND 5) AS avg_stars
    FROM (SELECT DISTINCT * FROM raw_review)
    WHERE business_id IS NOT NULL AND try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
    GROUP BY ALL
)
SELECT d.business_id, d.review_day, d.n_reviews,
       coalesce(sum(e.n_reviews), 0)::BIGINT AS n_before, d.avg_stars
FROM daily d
LEFT JOIN daily e ON e.business_id = d.business_id AND d.review_day - e.review_day BETWEEN 1 AND 30
WHERE d.n_reviews >= 5
GROUP BY ALL
HAVING 6 * d.n_reviews >= n_before
