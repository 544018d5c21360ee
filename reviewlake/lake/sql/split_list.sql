-- Every untrimmed piece of every category list.
SELECT business_id AS b_id,
       (generate_subscripts(string_split(categories, ','), 1) - 1)::INTEGER AS position,
       unnest(string_split(categories, ',')) AS piece
FROM raw_business
