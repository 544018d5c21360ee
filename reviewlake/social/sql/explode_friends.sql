-- Each user's distinct friends, and whether they are known and mutual.
WITH listed AS (
    SELECT DISTINCT user_id, trim(piece, ' ') AS friend_id
    FROM raw_user, unnest(string_split(friends, ',')) AS pieces(piece)
    WHERE friend_id NOT IN ('', 'None', user_id)
)
SELECT user_id, friend_id,
       friend_id IN (SELECT user_id FROM raw_user) AS is_known,
       EXISTS (FROM listed b WHERE b.user_id = a.friend_id AND b.friend_id = a.user_id) AS is_mutual
FROM listed a
