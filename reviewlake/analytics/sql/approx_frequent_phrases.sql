-- The two-word phrases that make up at least 0.15% of their tone's phrases.
WITH texts AS (
    SELECT CASE WHEN stars > 3 THEN 'positive' ELSE 'critical' END AS tone,
           regexp_extract_all(lower(text), '\p{L}+') AS words
    FROM (SELECT DISTINCT * FROM raw_review WHERE stars BETWEEN 1 AND 5)
), phrases AS (
    SELECT tone, unnest(words) || ' ' || unnest(words[2:]) AS phrase FROM texts
)
SELECT tone, phrase, count(*) AS approx_count,
       sum(count(*)) OVER (PARTITION BY tone)::BIGINT AS n_total
FROM phrases
WHERE phrase IS NOT NULL
GROUP BY tone, phrase
QUALIFY approx_count >= n_total * 0.0015
