-- Each user's label after ten iterations of label propagation.
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id AS src, trim(piece, ' ') AS dst
    FROM raw_user, unnest(string_split(friends, ',')) AS pieces(piece)
    WHERE dst <> src AND trim(piece, ' ') IN (SELECT user_id FROM raw_user)
), voters AS (
    SELECT src, dst FROM links
    UNION SELECT dst, src FROM links
    UNION SELECT user_id, user_id FROM raw_user
), labels(iteration, user_id, label) AS (
    SELECT 0, user_id, user_id FROM raw_user
    UNION ALL
    SELECT iteration + 1, dst, first(label ORDER BY votes DESC, label)
    FROM (SELECT iteration, dst, label, count(*) AS votes
          FROM labels JOIN voters ON src = user_id
          WHERE iteration < 10
          GROUP BY ALL)
    GROUP BY iteration, dst
)
SELECT user_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM labels
WHERE iteration = 10
