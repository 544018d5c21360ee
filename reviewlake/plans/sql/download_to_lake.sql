-- What becomes of each dataset's lines in each lake table.
WITH routed AS (
    SELECT [name FOR name IN ['review', 'user', 'business', 'checkin', 'tip']
            IF contains(file_name, name)][1] AS dataset,
           try_cast(line AS JSON) AS record
    FROM download_lines
    WHERE ends_with(file_name, '.json')
), numbers AS (
    SELECT table_name[5:] AS dataset, column_name AS field, data_type
    FROM information_schema.columns
    WHERE table_name IN ('raw_review', 'raw_user') AND data_type IN ('BIGINT', 'DOUBLE')
), judged AS (
    SELECT dataset, record,
           coalesce(json_type(record) = 'OBJECT' AND (
               dataset IN ('checkin', 'tip')
               OR json_type(record, dataset || '_id') = 'VARCHAR'
                  AND (record ->> (dataset || '_id')) <> ''
           ), false) AND NOT EXISTS (
               FROM numbers
               WHERE numbers.dataset = routed.dataset AND CASE
                   WHEN coalesce(json_type(record, field), 'NULL') = 'NULL' THEN false
                   WHEN data_type = 'DOUBLE'
                       THEN json_type(record, field) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   ELSE json_type(record, field) NOT IN ('BIGINT', 'UBIGINT')
                        OR try_cast(record ->> field AS BIGINT) IS NULL END
           ) AS accepted
    FROM routed
), listings AS (
    SELECT record ->> 'business_id' AS business_id, count(*) AS n
    FROM judged WHERE dataset = 'business' AND accepted GROUP BY ALL
), yields AS (
    SELECT table_name, accepted, CASE table_name
        WHEN 'review' THEN coalesce(n, 0)
        WHEN 'business_rest' THEN coalesce(list_contains(string_split(
            CASE json_type(record, 'categories')
                 WHEN 'ARRAY' THEN array_to_string(record ->> '$.categories[*]', ',')
                 ELSE record ->> 'categories' END, ',')[1:3], 'Restaurants'), false)::INTEGER
        ELSE 1 END AS n_made
    FROM (VALUES ('business', 'business'), ('business_rest', 'business'), ('review', 'review'),
                 ('checkin', 'checkin'), ('tip', 'tip'), ('user', 'user')) lake(table_name, dataset)
    LEFT JOIN judged USING (dataset)
    LEFT JOIN listings ON business_id = (record ->> 'business_id')
)
SELECT table_name, count(accepted) AS n_lines, count(*) FILTER (NOT accepted) AS n_quarantined,
       count(*) FILTER (accepted AND n_made = 0) AS n_left_out,
       coalesce(sum(n_made) FILTER (accepted), 0)::BIGINT AS n_rows,
       CASE WHEN n_rows > 0 THEN 'SUCCESS' ELSE 'FAIL' END AS status
FROM yields
GROUP BY table_name
