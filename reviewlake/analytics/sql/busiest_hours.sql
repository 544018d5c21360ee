-- Each business's three most visited hours of the week.
WITH visits AS (
    SELECT business_id, try_cast(item AS TIMESTAMP) AS moment
    FROM (SELECT business_id, trim(unnest(string_split(date, ',')), ' ') AS item FROM raw_checkin)
    WHERE business_id IS NOT NULL AND try_cast(item AS TIMESTAMP_S)::VARCHAR = item
), slots AS (
    SELECT business_id, isodow(moment)::INTEGER AS day_number, hour(moment)::INTEGER AS hour,
           count(*) AS n_visits
    FROM visits
    GROUP BY ALL
)
SELECT business_id,
       row_number() OVER (
           PARTITION BY business_id ORDER BY n_visits DESC, day_number, hour
       )::INTEGER AS rank,
       day_number, hour, n_visits,
       n_visits / sum(n_visits) OVER (PARTITION BY business_id) AS share
FROM slots
QUALIFY rank <= 3
