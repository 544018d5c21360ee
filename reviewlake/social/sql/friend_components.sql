-- Each user's network, by spreading the smallest id along friendships.
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id AS src, trim(piece, ' ') AS dst
    FROM raw_user, unnest(string_split(friends, ',')) AS pieces(piece)
    WHERE dst <> src AND trim(piece, ' ') IN (SELECT user_id FROM raw_user)
), friends AS (
    SELECT src, dst FROM links UNION SELECT dst, src FROM links
), reached(origin, user_id) AS (
    SELECT user_id, user_id FROM raw_user
    UNION
    SELECT origin, dst FROM reached JOIN friends ON src = user_id WHERE origin < dst
)
SELECT user_id, min(origin) AS component_id,
       count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY user_id
