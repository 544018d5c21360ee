-- The undeclared and absent fields of each downloaded file.
WITH objects AS (
    SELECT [name FOR name IN ['review', 'user', 'business', 'checkin', 'tip']
            IF contains(file_name, name)][1] AS dataset,
           file_name, byte_offset, list_distinct(json_keys(try_cast(line AS JSON))) AS present,
           count(*) OVER (PARTITION BY file_name) AS n_objects
    FROM download_lines
    WHERE ends_with(file_name, '.json') AND try(json_type(line)) = 'OBJECT'
), compared AS (
    FROM objects JOIN (
        SELECT table_name[5:] AS dataset, list(column_name) AS declared
        FROM information_schema.columns GROUP BY table_name
    ) USING (dataset)
), findings AS (
    SELECT *, 'undeclared' AS drift,
           unnest([name FOR name IN present IF NOT list_contains(declared, name)]) AS field
    FROM compared
    UNION ALL
    SELECT *, 'absent', unnest([name FOR name IN declared IF NOT list_contains(present, name)])
    FROM compared
)
SELECT dataset, file_name, field, drift, count(*) AS n_lines, n_objects,
       min(byte_offset) AS first_offset
FROM findings
GROUP BY ALL
