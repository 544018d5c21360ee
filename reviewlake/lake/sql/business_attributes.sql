-- Each business's attributes that are set, with nested groups flattened.
WITH respelled AS (
    SELECT business_id, try_cast(
        attributes.replace('''', '"').replace(': True', ': true').replace(': False', ': false')
                  .replace(': None', ': null') AS JSON
    ) AS record
    FROM raw_business
)
SELECT business_id AS b_id, node.fullkey[3:] AS attribute, node.value ->> '$' AS value
FROM respelled, json_tree(record) AS node
WHERE node.type NOT IN ('OBJECT', 'ARRAY', 'NULL')
