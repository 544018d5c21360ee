-- Each business's stated count and rating beside those of its reviews.
WITH found AS (
    SELECT business_id, count(*) AS n, avg(stars) FILTER (stars BETWEEN 1 AND 5) AS mean
    FROM (SELECT DISTINCT * FROM raw_review)
    GROUP BY ALL
)
SELECT business_id AS b_id,
       CASE WHEN review_count SIMILAR TO '\d{1,18}'
            THEN review_count::BIGINT END AS stated_reviews,
       coalesce(n, 0) AS n_reviews,
       stated_reviews - n_reviews AS missing_reviews,
       CASE WHEN stars SIMILAR TO '-?\d+(\.\d+)?' THEN stars::DOUBLE END AS stated_star,
       round(mean * 2) / 2 AS found_star,
       stated_star = found_star AS star_agrees
FROM raw_business LEFT JOIN found USING (business_id)
