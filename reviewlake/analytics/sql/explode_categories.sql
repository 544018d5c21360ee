-- Each business's distinct categories and where each is first listed.
SELECT business_id AS b_id, trim(piece, ' ') AS category, (min(place) - 1)::INTEGER AS position
FROM raw_business, unnest(string_split(categories, ',')) WITH ORDINALITY AS pieces(piece, place)
WHERE category <> ''
GROUP BY ALL
