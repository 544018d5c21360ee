-- Each list of visits with its length and its first visit's day.
WITH landed AS (SELECT nullif(COLUMNS(*), '') FROM raw_checkin)
SELECT business_id, date,
       CASE WHEN try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
            THEN try_cast(left(date, 10) AS DATE) END AS date_only,
       isodow(date_only)::VARCHAR AS day_number,
       strftime(date_only, '%a') AS day,
       coalesce(len(string_split(date, ',')), 0)::INTEGER AS checkin_count
FROM landed
