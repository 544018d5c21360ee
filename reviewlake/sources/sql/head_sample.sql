-- The first 250 review lines and user lines.
SELECT CASE WHEN contains(file_name, 'review') THEN 'review' ELSE 'user' END AS dataset,
       row_number() OVER (PARTITION BY dataset ORDER BY file_name, byte_offset) AS line_number,
       line
FROM download_lines
WHERE ends_with(file_name, '.json') AND regexp_matches(file_name, 'review|user')
QUALIFY line_number <= 250
