-- The check-in table without its lists.
SELECT business_id,
       CASE WHEN try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
            THEN try_cast(left(date, 10) AS DATE) END AS date_only,
       isodow(date_only)::VARCHAR AS day_number,
       strftime(date_only, '%a') AS day,
       coalesce(len(string_split(nullif(date, ''), ',')), 0)::INTEGER AS checkin_count
FROM raw_checkin
