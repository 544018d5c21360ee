-- Each year's reviews by that year's elite users and by the others.
SELECT try_cast(left(date, 4) AS INTEGER) AS review_year,
       coalesce(left(date, 4) IN [trim(piece, ' ') FOR piece IN string_split(elite, ',')], false)
           AS is_elite,
       count(*) AS n_reviews,
       count(DISTINCT user_id) AS n_users,
       avg(stars) FILTER (stars BETWEEN 1 AND 5) AS avg_stars,
       avg(r.useful) FILTER (r.useful >= 0) AS avg_useful,
       avg(length(text)) AS avg_length
FROM (SELECT DISTINCT * FROM raw_review) r JOIN raw_user USING (user_id)
WHERE try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
GROUP BY 1, 2
