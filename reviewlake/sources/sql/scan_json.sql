-- The downloaded review lines, with malformed ones flagged.
WITH lines AS (
    SELECT file_name, byte_offset, try_cast(line AS JSON) AS parsed FROM download_lines
    WHERE contains(file_name, 'review') AND ends_with(file_name, '.json')
      AND NOT regexp_full_match(line, '[ \t]*')
), checked AS (
    SELECT *,
           json_type(parsed) IS DISTINCT FROM 'OBJECT'
           OR coalesce(json_type(parsed, 'stars'), 'NULL')
              NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
           OR list_bool_or([
               coalesce(json_type(parsed, vote), 'NULL') <> 'NULL' AND (
                   json_type(parsed, vote) NOT IN ('BIGINT', 'UBIGINT')
                   OR try_cast(parsed ->> vote AS BIGINT) IS NULL
               ) FOR vote IN ['useful', 'funny', 'cool']
           ]) AS malformed
    FROM lines
), records AS (
    SELECT *, CASE WHEN NOT malformed THEN parsed END AS record FROM checked
)
SELECT file_name, byte_offset, malformed,
       record ->> 'review_id' AS review_id,
       record ->> 'user_id' AS user_id,
       record ->> 'business_id' AS business_id,
       (record ->> 'stars')::DOUBLE AS stars,
       (record ->> 'useful')::BIGINT AS useful,
       (record ->> 'funny')::BIGINT AS funny,
       (record ->> 'cool')::BIGINT AS cool,
       record ->> 'text' AS text,
       record ->> 'date' AS date
FROM records
