-- Reviews by state, city and year, with subtotals.
WITH placed AS (
    SELECT lower(trim(state, ' ')) AS state, lower(trim(city, ' ')) AS city, user_id, r.stars,
           CASE WHEN try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
                THEN try_cast(left(date, 10) AS DATE) END AS day,
           year(day)::INTEGER AS review_year
    FROM (SELECT DISTINCT * FROM raw_review) r JOIN raw_business USING (business_id)
)
SELECT CASE grouping(state, city, review_year)
            WHEN 0 THEN 'year' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total' END AS level,
       state, city, review_year, count(*) AS n_reviews, count(DISTINCT user_id) AS n_reviewers,
       avg(stars) FILTER (stars BETWEEN 1 AND 5) AS avg_stars
FROM placed
GROUP BY ROLLUP (state, city, review_year)
HAVING n_reviews > 0
