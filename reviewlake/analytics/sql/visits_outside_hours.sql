-- Each business's visits, and those that fall in none of its opening periods.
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
), visits AS (
    SELECT business_id, try_cast(item AS TIMESTAMP) AS moment
    FROM (SELECT business_id, trim(unnest(string_split(date, ',')), ' ') AS item FROM raw_checkin)
    WHERE business_id IS NOT NULL AND try_cast(item AS TIMESTAMP_S)::VARCHAR = item
)
SELECT business_id AS b_id, count(*) AS n_visits,
       count(*) FILTER (NOT EXISTS (
           FROM periods p
           WHERE p.business_id = v.business_id AND (
               day = dayname(moment) AND moment::TIME >= opens
                   AND (moment::TIME < closes OR closes <= opens)
               OR day = dayname(moment - INTERVAL 1 DAY)
                   AND closes <= opens AND moment::TIME < closes
           )
       )) AS n_outside
FROM visits v SEMI JOIN periods USING (business_id)
GROUP BY business_id
