-- The reviews of known businesses with the names of user and business.
SELECT r.user_id, u.name AS user_name, review_id, business_id, b.name, r.stars, date
FROM raw_review r JOIN raw_business b USING (business_id) LEFT JOIN raw_user u USING (user_id)
