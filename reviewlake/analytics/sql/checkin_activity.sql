-- Each business's visits per day, weekday and month.
WITH visits AS (
    SELECT business_id, try_cast(item AS TIMESTAMP) AS moment
    FROM (SELECT business_id, trim(unnest(string_split(date, ',')), ' ') AS item FROM raw_checkin)
    WHERE business_id IS NOT NULL AND try_cast(item AS TIMESTAMP_S)::VARCHAR = item
)
SELECT business_id, 'day' AS grain, strftime(moment, '%Y-%m-%d') AS period, count(*) AS n
FROM visits GROUP BY ALL
UNION ALL SELECT business_id, 'weekday', strftime(moment, '%a'), count(*) FROM visits GROUP BY ALL
UNION ALL SELECT business_id, 'month', strftime(moment, '%Y-%m'), count(*) FROM visits GROUP BY ALL
