-- The business, check-in and tip lines that are not one JSON object.
WITH routed AS (
    SELECT *,
           [name FOR name IN ['review', 'user', 'business', 'checkin', 'tip']
            IF contains(file_name, name)][1] AS dataset
    FROM download_lines
    WHERE ends_with(file_name, '.json')
)
SELECT dataset, file_name, byte_offset, line
FROM routed
WHERE dataset IN ('business', 'checkin', 'tip') AND try(json_type(line)) IS DISTINCT FROM 'OBJECT'
