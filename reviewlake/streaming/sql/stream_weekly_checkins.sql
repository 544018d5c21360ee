-- Visits per state in each sliding window of seven days.
WITH visits AS (
    SELECT business_id, try_cast(item AS TIMESTAMP) AS moment
    FROM (SELECT business_id, trim(unnest(string_split(date, ',')), ' ') AS item FROM raw_checkin)
    WHERE business_id IS NOT NULL AND try_cast(item AS TIMESTAMP_S)::VARCHAR = item
)
SELECT lower(trim(state, ' ')) AS state, moment::DATE - days_back::INTEGER AS window_start,
       count(*) AS n_visits
FROM visits JOIN raw_business USING (business_id), range(7) AS week(days_back)
WHERE state IS NOT NULL
GROUP BY ALL
