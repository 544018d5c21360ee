-- The versions of each business: its unbroken runs of deliveries with equal values.
WITH calendar AS (
    SELECT delivery_date, row_number() OVER by_date AS number,
           lead(delivery_date) OVER by_date AS following
    FROM (SELECT DISTINCT delivery_date FROM business_deliveries)
    WINDOW by_date AS (ORDER BY delivery_date)
), runs AS (
    SELECT * EXCLUDE number RENAME (business_id AS b_id, stars AS star),
           number - row_number() OVER (
               PARTITION BY business_id, name, address, city, state, postal_code, latitude,
                            longitude, stars, review_count, is_open, attributes, categories, hours
               ORDER BY number
           ) AS run
    FROM business_deliveries JOIN calendar USING (delivery_date)
), versions AS (
    SELECT * EXCLUDE (delivery_date, following), min(delivery_date) AS valid_from,
           arg_max_null(following, delivery_date) AS valid_to
    FROM runs
    GROUP BY ALL
)
SELECT * EXCLUDE run FROM versions
