-- The type and number of values of each top-level field of each dataset.
WITH routed AS (
    SELECT try_cast(line AS JSON) AS record,
           [name FOR name IN ['review', 'user', 'business', 'checkin', 'tip']
            IF contains(file_name, name)][1] AS dataset
    FROM download_lines
    WHERE ends_with(file_name, '.json')
), members AS (
    SELECT dataset, member.key AS field, nullif(member.type, 'NULL') AS kind
    FROM routed, json_each(record) AS member
    WHERE dataset IS NOT NULL AND json_type(record) = 'OBJECT'
)
SELECT dataset, field,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS data_type,
       count(kind) AS n_values
FROM members
GROUP BY dataset, field
