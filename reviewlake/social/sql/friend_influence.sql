-- Per business, the users who first reviewed it after one of their friends.
WITH links AS (
    SELECT DISTINCT user_id AS src, trim(piece, ' ') AS dst
    FROM raw_user, unnest(string_split(friends, ',')) AS pieces(piece)
    WHERE dst <> src AND trim(piece, ' ') IN (SELECT user_id FROM raw_user)
), friends AS (
    SELECT src, dst FROM links UNION SELECT dst, src FROM links
), firsts AS (
    SELECT business_id, user_id, min(date) AS moment
    FROM raw_review SEMI JOIN raw_user USING (user_id)
    WHERE business_id IS NOT NULL AND try_cast(date AS TIMESTAMP_S)::VARCHAR = date
    GROUP BY ALL
), earliest_friend AS (
    SELECT business_id, dst AS user_id, min(moment) AS friend_moment
    FROM firsts JOIN friends ON src = firsts.user_id
    GROUP BY business_id, dst
)
SELECT business_id, count(*) AS n_reviewers,
       count(*) FILTER (friend_moment < moment) AS n_after_friend
FROM firsts LEFT JOIN earliest_friend USING (business_id, user_id)
GROUP BY business_id
