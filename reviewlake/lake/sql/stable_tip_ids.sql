-- The tips with their copies numbered, without the id that is hashed from that.
SELECT *, row_number() OVER (PARTITION BY user_id, business_id, text, date, compliment_count)
          AS occurrence
FROM raw_tip
