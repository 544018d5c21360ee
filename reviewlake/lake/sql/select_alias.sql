-- The first day, its weekday and the length of each check-in list.
SELECT business_id,
       CASE WHEN try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
            THEN try_cast(left(date, 10) AS DATE) END AS first_listed_day,
       strftime(first_listed_day, '%a') AS first_listed_weekday,
       coalesce(len(string_split(nullif(date, ''), ',')), 0)::INTEGER AS n_listed
FROM raw_checkin
