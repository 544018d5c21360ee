-- Each user's reviews and tips, split at pauses of over 30 minutes.
WITH events AS (
    SELECT user_id, try_cast(date AS TIMESTAMP) AS moment,
           count(*) FILTER (is_review) AS n_reviews, count(*) FILTER (NOT is_review) AS n_tips
    FROM (SELECT user_id, date, true AS is_review FROM raw_review
          UNION ALL SELECT user_id, date, false FROM raw_tip)
    WHERE user_id IS NOT NULL AND try_cast(date AS TIMESTAMP_S)::VARCHAR = date
    GROUP BY ALL
), paused AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) AS pause FROM events
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id ORDER BY moment) AS session
    FROM paused
)
SELECT user_id, min(moment) AS session_start, max(moment) AS session_end,
       sum(n_reviews)::BIGINT AS n_reviews, sum(n_tips)::BIGINT AS n_tips
FROM numbered
GROUP BY user_id, session
