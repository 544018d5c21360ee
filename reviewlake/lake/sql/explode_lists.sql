-- Every non-empty item of the users' elite years.
SELECT user_id, (place - 1)::INTEGER AS position, trim(piece, ' ') AS item
FROM raw_user, unnest(string_split(elite, ',')) WITH ORDINALITY AS pieces(piece, place)
WHERE item <> ''
