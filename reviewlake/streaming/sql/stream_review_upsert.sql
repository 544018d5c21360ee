-- The newest version of each updated review, and how many it has.
SELECT * EXCLUDE (update_id, received_at), update_id, received_at,
       count(*) OVER (PARTITION BY review_id) AS n_versions
FROM review_updates
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, update_id DESC) = 1
