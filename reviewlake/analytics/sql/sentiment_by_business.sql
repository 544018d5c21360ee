-- The mean word-list score of each known business's reviews and tips.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_id, *
    FROM (SELECT business_id, 'review' AS source, text FROM raw_review
          UNION ALL SELECT business_id, 'tip', text FROM raw_tip)
), scores AS (
    SELECT text_id, sum(score) AS score
    FROM (SELECT text_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM texts)
    JOIN sentiment_lexicon USING (word)
    GROUP BY ALL
)
SELECT business_id, source, count(*) AS n_texts, avg(coalesce(score, 0)) AS avg_sentiment
FROM texts LEFT JOIN scores USING (text_id) SEMI JOIN raw_business USING (business_id)
GROUP BY ALL
