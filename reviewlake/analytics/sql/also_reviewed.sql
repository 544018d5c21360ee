-- Each business's five closest others by shared audience, from all pairs.
WITH audiences AS (
    SELECT business_id, user_id, count(*) OVER (PARTITION BY business_id) AS size
    FROM raw_review SEMI JOIN raw_business USING (business_id)
    WHERE user_id IS NOT NULL
    GROUP BY business_id, user_id
), pairs AS (
    SELECT a.business_id AS b_id, b.business_id AS other_b_id, count(*) AS n_shared,
           n_shared / (a.size + b.size - n_shared) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id, a.size, b.size
    HAVING n_shared >= 2
)
SELECT b_id,
       row_number() OVER (
           PARTITION BY b_id ORDER BY similarity DESC, n_shared DESC, other_b_id
       )::INTEGER AS rank,
       other_b_id, n_shared, similarity
FROM pairs
QUALIFY rank <= 5
