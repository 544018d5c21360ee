-- The lines of each dataset that are staged and rejected.
WITH routed AS (
    SELECT file_name, line,
           [name FOR name IN ['review', 'user', 'business', 'checkin', 'tip']
            IF contains(file_name, name)][1] AS dataset
    FROM download_lines
    WHERE ends_with(file_name, '.json')
)
SELECT dataset, format, count(DISTINCT file_name) AS n_files, count(line) AS n_lines,
       CASE format WHEN 'json' THEN least(n_lines, 1000000)
            ELSE count(*) FILTER (try(json_type(line)) = 'OBJECT') END AS n_staged,
       CASE format WHEN 'json' THEN 0 ELSE n_lines - n_staged END AS n_rejected
FROM (VALUES ('review', 'json'), ('user', 'json'), ('business', 'csv'), ('checkin', 'csv'),
             ('tip', 'csv')) expected(dataset, format)
LEFT JOIN routed USING (dataset)
GROUP BY dataset, format
