-- The contents of each monthly partition of the review table.
SELECT CASE WHEN try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
            THEN left(date, 7) ELSE 'unknown' END AS review_month,
       count(*) AS n_rows,
       count(DISTINCT business_id) AS n_businesses,
       coalesce(sum(length(text)), 0)::BIGINT AS text_length
FROM raw_review SEMI JOIN raw_business USING (business_id)
GROUP BY ALL
