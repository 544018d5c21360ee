-- Each review beside its business in the latest delivery up to the review's day.
WITH reviews AS (
    SELECT DISTINCT review_id, business_id,
           CASE WHEN try_cast(left(date, 10) AS DATE)::VARCHAR = left(date, 10)
                THEN try_cast(left(date, 10) AS DATE) END AS day
    FROM raw_review
), dated AS (
    SELECT *, (SELECT max(delivery_date) FROM business_deliveries
               WHERE delivery_date <= day) AS latest
    FROM reviews
)
SELECT review_id, dated.business_id, latest AS delivery_date,
       CASE WHEN day IS NULL THEN 'no_day' WHEN latest IS NULL THEN 'too_early'
            WHEN listing.business_id IS NULL THEN 'not_listed' ELSE 'listed' END AS status,
       name, stars AS star, is_open, categories
FROM dated
LEFT JOIN business_deliveries listing
       ON listing.business_id = dated.business_id AND listing.delivery_date = latest
