-- What is left of each user id after the erasure.
WITH erased AS (
    SELECT coalesce(list(user_id) FILTER (user_id IS NOT NULL), []) AS ids FROM erasure_requests
), profiles AS (
    SELECT user_id, [item FOR item IN string_split(friends, ',')
                     IF NOT list_contains(ids, trim(item, ' '))] AS items
    FROM raw_user, erased
), traces AS (
    SELECT user_id, 'user' AS kind,
           CASE WHEN len(items) = 0 THEN 'None' WHEN len(items) > 0 THEN array_to_string(items, ',')
           END AS friends
    FROM profiles
    UNION ALL SELECT user_id, 'review', NULL FROM raw_review
              SEMI JOIN raw_business USING (business_id)
    UNION ALL SELECT nullif(user_id, ''), 'tip', NULL FROM raw_tip
)
SELECT user_id, bool_or(kind = 'user') AS in_user, max(friends) AS friends,
       count(*) FILTER (kind = 'review') AS n_reviews, count(*) FILTER (kind = 'tip') AS n_tips
FROM traces ANTI JOIN erasure_requests USING (user_id)
GROUP BY user_id
