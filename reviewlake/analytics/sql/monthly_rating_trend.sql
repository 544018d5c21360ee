-- Each business's mean rating per month, over twelve months and to date.
WITH monthly AS (
    SELECT business_id, date_trunc('month', try_cast(left(date, 10) AS DATE)) AS month,
           count(*) AS n, sum(stars) AS total
    FROM (SELECT DISTINCT * FROM raw_review)
    WHERE stars BETWEEN 1 AND 5 AND try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
    GROUP BY ALL
)
SELECT m.business_id, strftime(m.month, '%Y-%m') AS review_month,
       m.n AS n_reviews, m.total / m.n AS avg_stars,
       sum(e.total) FILTER (date_diff('month', e.month, m.month) < 12)
           / sum(e.n) FILTER (date_diff('month', e.month, m.month) < 12) AS avg_stars_12m,
       sum(e.total) / sum(e.n) AS avg_stars_to_date
FROM monthly m JOIN monthly e ON e.business_id = m.business_id AND e.month <= m.month
GROUP BY m.business_id, m.month, m.n, m.total
