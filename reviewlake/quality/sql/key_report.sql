-- The null, repeated and conflicting ids of businesses, users and reviews.
WITH users AS (
    SELECT user_id, name, review_count, member_since, useful, funny, cool, elite, friends, fans,
           average_stars, compliment_cool, compliment_cute, compliment_funny, compliment_hot
    FROM raw_user
), keyed AS (
    SELECT 'b_id' AS key, business_id AS id, to_json(b)::VARCHAR AS content
    FROM (SELECT * EXCLUDE attributes FROM raw_business) b
    UNION ALL SELECT 'user_id', user_id, to_json(u)::VARCHAR FROM users u
    UNION ALL SELECT 'review_id', review_id, to_json(r)::VARCHAR FROM raw_review r
), counted AS (
    SELECT key, id, count(*) AS n, count(DISTINCT content) AS n_variants FROM keyed GROUP BY ALL
)
SELECT key, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS n_null,
       count(id) FILTER (n > 1) AS n_repeated,
       count(id) FILTER (n_variants > 1) AS n_conflicting
FROM (VALUES ('b_id'), ('user_id'), ('review_id')) wanted(key) LEFT JOIN counted USING (key)
GROUP BY key
