WITH $file_records,
top_level AS (
    SELECT file_name, batch_date, place, path, record -> path AS value
    FROM (SELECT *, unnest(json_keys(record)) AS path FROM file_records)
),
paths AS (
    SELECT * FROM top_level
    UNION ALL
    SELECT file_name, batch_date, place, path || '.' || child, value -> child
    FROM (SELECT *, unnest(json_keys(value)) AS child FROM top_level)
)
SELECT batch_date, path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(value)) END AS json_type,
       count(DISTINCT (file_name, place)) AS records, count(DISTINCT file_name) AS files
FROM paths
GROUP BY ALL
