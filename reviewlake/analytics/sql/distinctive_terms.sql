-- Each business's five words with the highest tf-idf.
WITH occurrences AS (
    SELECT business_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word
    FROM (SELECT DISTINCT * FROM raw_review WHERE business_id IS NOT NULL)
), uses AS (
    SELECT business_id, word, count(*) AS n_uses, count(*) OVER (PARTITION BY word) AS n_businesses
    FROM occurrences
    GROUP BY business_id, word
), scored AS (
    SELECT *, n_uses * ln((SELECT count(DISTINCT business_id) FROM uses) / n_businesses) AS score
    FROM uses
)
SELECT business_id,
       row_number() OVER (
           PARTITION BY business_id ORDER BY round(score, 6) DESC, word
       )::INTEGER AS rank,
       word, n_uses, n_businesses, score
FROM scored
QUALIFY rank <= 5
