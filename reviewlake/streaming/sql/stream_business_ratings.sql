-- Each business's rating from the newest version of every review.
WITH current_versions AS (
    SELECT business_id, stars
    FROM (FROM raw_review UNION ALL BY NAME FROM review_updates)
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY received_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT business_id, count(*) AS n_reviews, count(*) FILTER (stars > 3) AS n_positive,
       avg(stars) AS avg_stars
FROM current_versions
WHERE business_id IS NOT NULL AND stars BETWEEN 1 AND 5
GROUP BY business_id
