-- Each month of the review table before and after the updates are applied.
WITH versions AS (
    SELECT business_id, date, stars, text, true AS was_stored,
           review_id NOT IN (SELECT review_id FROM review_updates) AS is_stored
    FROM raw_review
    UNION ALL
    (SELECT business_id, date, stars, text, false, true FROM review_updates
     QUALIFY row_number() OVER (PARTITION BY review_id
                                ORDER BY received_at DESC, update_id DESC) = 1)
)
SELECT CASE WHEN try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
            THEN left(date, 7) ELSE 'unknown' END AS review_month,
       bool_or(was_stored <> is_stored) AS reloaded,
       count(*) FILTER (was_stored) AS n_rows_before,
       count(*) FILTER (is_stored) AS n_rows,
       count(*) FILTER (is_stored AND stars > 3 AND NOT isnan(stars)) AS n_positive,
       coalesce(sum(length(text)) FILTER (is_stored), 0)::BIGINT AS text_length
FROM versions SEMI JOIN raw_business USING (business_id)
GROUP BY ALL
