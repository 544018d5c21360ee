-- The pairs of categories that are listed together, and their lift.
WITH listed AS (
    SELECT DISTINCT business_id, trim(piece, ' ') AS category
    FROM raw_business, unnest(string_split(categories, ',')) AS pieces(piece)
    WHERE category <> ''
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS n FROM listed
)
SELECT a.category AS category_a, b.category AS category_b,
       count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(DISTINCT business_id) FROM listed) / (a.n * b.n) AS lift
FROM sized a JOIN sized b ON a.business_id = b.business_id AND a.category < b.category
GROUP BY a.category, b.category, a.n, b.n
