-- Each check-in list and the date at its start.
SELECT business_id, date,
       CASE WHEN try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
            THEN try_cast(left(date, 10) AS DATE) END AS date_only
FROM raw_checkin
