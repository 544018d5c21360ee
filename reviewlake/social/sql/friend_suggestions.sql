-- Each user's five strangers with the most mutual friends, from all pairs.
WITH links AS (
    SELECT DISTINCT user_id AS src, trim(piece, ' ') AS dst
    FROM raw_user, unnest(string_split(friends, ',')) AS pieces(piece)
    WHERE dst <> src AND trim(piece, ' ') IN (SELECT user_id FROM raw_user)
), mutual AS (
    SELECT src, dst FROM links INTERSECT SELECT dst, src FROM links
), pairs AS (
    SELECT a.src, b.dst, count(*) AS n_common
    FROM mutual a JOIN mutual b ON a.dst = b.src AND a.src <> b.dst
    GROUP BY ALL
)
SELECT src AS user_id,
       row_number() OVER (PARTITION BY src ORDER BY n_common DESC, dst)::INTEGER AS rank,
       dst AS suggested_id, n_common
FROM pairs
ANTI JOIN (SELECT src, dst FROM links UNION SELECT dst, src FROM links) USING (src, dst)
QUALIFY rank <= 5
