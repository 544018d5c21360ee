-- The users with the fifteen columns that the lake keeps.
SELECT user_id, name, review_count, member_since, useful, funny, cool, elite, friends, fans,
       average_stars, compliment_cool, compliment_cute, compliment_funny, compliment_hot
FROM raw_user
