-- The opening periods that end after 22:00 or on the next day.
WITH entries AS (
    SELECT business_id, regexp_split_to_array(unnest(regexp_extract_all(hours,
        '[''"](Mon|Tues|Wednes|Thurs|Fri|Satur|Sun)day[''"]: *'
        || '[''"]([01]?\d|2[0-3]):[0-5]?\d-([01]?\d|2[0-3]):[0-5]?\d[''"]'
    )), '[''"]') AS parts
    FROM raw_business
), periods AS (
    SELECT business_id, parts[2] AS day, parts[4] AS hours,
           strptime(split_part(hours, '-', 1), '%H:%M')::TIME AS opens,
           strptime(split_part(hours, '-', 2), '%H:%M')::TIME AS closes
    FROM entries
)
SELECT DISTINCT business_id AS b_id, day, hours FROM periods
WHERE closes > TIME '22:00' OR closes <= opens
