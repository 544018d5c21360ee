-- Every item of every check-in list, as a time where it is one.
WITH items AS (
    SELECT business_id, generate_subscripts(string_split(date, ','), 1) AS place,
           trim(unnest(string_split(date, ',')), ' ') AS item
    FROM raw_checkin
)
SELECT business_id, (place - 1)::INTEGER AS position,
       CASE WHEN try_cast(item AS TIMESTAMP_S)::VARCHAR = item
            THEN try_cast(item AS TIMESTAMP) END AS visit_time
FROM items
