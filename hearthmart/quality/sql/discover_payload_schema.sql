WITH names AS (
    SELECT sent_at, dataset, record, unnest(list_distinct(json_keys(record))) AS field_name FROM routed_messages
), fields AS (
    SELECT sent_at, dataset, field_name, json_type(record, '/' || field_name) AS kind
    FROM names
    WHERE (dataset, field_name) <> ('indicators', 'series_id')
    UNION ALL
    SELECT sent_at, dataset, 'series_id', ifnull(json_type(doc, '/series_id'), 'NULL')
    FROM routed_messages
    WHERE dataset = 'indicators'
)
SELECT sent_at::DATE AS sent_day, dataset, field_name, count(*) AS records,
       count(*) FILTER (kind = 'VARCHAR') AS as_string,
       count(*) FILTER (kind IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS as_number,
       count(*) FILTER (kind = 'BOOLEAN') AS as_boolean,
       count(*) FILTER (kind = 'NULL') AS as_null,
       count(*) FILTER (kind IN ('ARRAY', 'OBJECT')) AS as_nested
FROM fields
GROUP BY ALL
