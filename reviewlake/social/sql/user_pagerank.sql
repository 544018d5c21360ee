-- Each user's score after twenty iterations of PageRank.
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id AS src, trim(piece, ' ') AS dst
    FROM raw_user, unnest(string_split(friends, ',')) AS pieces(piece)
    WHERE dst <> src AND trim(piece, ' ') IN (SELECT user_id FROM raw_user)
), users AS (
    SELECT user_id, count(dst) AS n_links, count(*) OVER () AS n
    FROM raw_user LEFT JOIN links ON src = user_id
    GROUP BY user_id
), scores(iteration, user_id, n_links, n, score) AS (
    SELECT 0, user_id, n_links, n, 1 / n FROM users
    UNION ALL
    SELECT iteration + 1, user_id, n_links, n, 0.15 / n + 0.85 * (
               coalesce(received, 0)
               + sum(CASE WHEN n_links = 0 THEN score ELSE 0 END) OVER () / n
           )
    FROM scores
    LEFT JOIN (SELECT dst, sum(score / n_links) AS received
               FROM scores JOIN links ON src = user_id
               GROUP BY dst) ON dst = user_id
    WHERE iteration < 20
)
SELECT user_id, n_links, score FROM scores WHERE iteration = 20
