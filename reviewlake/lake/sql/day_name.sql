-- The short weekday name of each check-in list's first date.
SELECT business_id,
       CASE WHEN try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
            THEN try_cast(left(date, 10) AS DATE) END AS date_only,
       strftime(date_only, '%a') AS day
FROM raw_checkin
