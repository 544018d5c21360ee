-- Each business with its reviews, rating, tips and visits.
WITH visits AS (
    SELECT business_id, try_cast(item AS TIMESTAMP) AS moment
    FROM (SELECT business_id, trim(unnest(string_split(date, ',')), ' ') AS item FROM raw_checkin)
    WHERE business_id IS NOT NULL AND try_cast(item AS TIMESTAMP_S)::VARCHAR = item
), visited AS (
    SELECT business_id, count(*) AS n, max(moment) AS last_visit FROM visits GROUP BY ALL
), tipped AS (
    SELECT business_id, count(*) AS n FROM (SELECT DISTINCT * FROM raw_tip) GROUP BY ALL
), reviewed AS (
    SELECT business_id, count(*) AS n, count(DISTINCT user_id) AS n_users,
           avg(stars) FILTER (stars BETWEEN 1 AND 5) AS avg_stars,
           max(try_cast(left(date, 10) AS DATE))
               FILTER (try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)) AS last_day
    FROM (SELECT DISTINCT * FROM raw_review)
    GROUP BY ALL
)
SELECT business_id AS b_id, name, coalesce(reviewed.n, 0) AS n_reviews,
       coalesce(n_users, 0) AS n_reviewers, avg_stars, last_day AS last_review_day,
       coalesce(tipped.n, 0) AS n_tips, coalesce(visited.n, 0) AS n_visits, last_visit
FROM raw_business
LEFT JOIN reviewed USING (business_id)
LEFT JOIN tipped USING (business_id)
LEFT JOIN visited USING (business_id)
