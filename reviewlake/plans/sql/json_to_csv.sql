-- The converted businesses without attributes and hours, whose spelling is free.
WITH objects AS (
    SELECT try_cast(line AS JSON) AS record FROM download_lines
    WHERE contains(file_name, 'business') AND ends_with(file_name, '.json')
      AND NOT regexp_matches(file_name, 'review|user')
)
SELECT nullif(record ->> 'business_id', '') AS business_id,
       nullif(record ->> 'name', '') AS name,
       nullif(record ->> 'address', '') AS address,
       nullif(record ->> 'city', '') AS city,
       nullif(record ->> 'state', '') AS state,
       nullif(record ->> 'postal_code', '') AS postal_code,
       try_cast(record ->> 'latitude' AS DOUBLE) AS latitude,
       try_cast(record ->> 'longitude' AS DOUBLE) AS longitude,
       try_cast(record ->> 'stars' AS DOUBLE) AS stars,
       try_cast(record ->> 'review_count' AS BIGINT) AS review_count,
       try_cast(record ->> 'is_open' AS BIGINT) AS is_open,
       nullif(CASE json_type(record, 'categories')
                   WHEN 'ARRAY' THEN array_to_string(record ->> '$.categories[*]', ',')
                   ELSE record ->> 'categories' END, '') AS categories
FROM objects
WHERE json_type(record) = 'OBJECT'
