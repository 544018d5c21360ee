-- The ISO weekday of each check-in list's first date, as text.
SELECT business_id,
       CASE WHEN try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
            THEN try_cast(left(date, 10) AS DATE) END AS date_only,
       isodow(date_only)::VARCHAR AS day_number
FROM raw_checkin
