-- The share of each joining year's users who wrote something in a later year.
WITH members AS (
    SELECT user_id, try_cast(left(member_since, 4) AS INTEGER) AS cohort_year,
           count(*) OVER (PARTITION BY cohort_year) AS cohort_size
    FROM raw_user
    WHERE try_cast(left(member_since, 10) AS DATE)::VARCHAR = left(member_since, 10)
), written AS (
    SELECT user_id, try_cast(left(date, 4) AS INTEGER) AS year
    FROM (SELECT user_id, date FROM raw_review UNION ALL SELECT user_id, date FROM raw_tip)
    WHERE try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
)
SELECT cohort_year, year - cohort_year AS years_since, cohort_size,
       count(DISTINCT user_id) AS n_active, n_active / cohort_size AS retention
FROM members JOIN written USING (user_id)
WHERE year >= cohort_year
GROUP BY cohort_year, year, cohort_size
