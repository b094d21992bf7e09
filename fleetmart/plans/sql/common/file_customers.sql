file_customers AS (
    SELECT file_name, batch_date, position::INTEGER AS position,
           fields[1] AS customer_id, fields[2] AS name, fields[3] AS email, fields[4] AS phone
    FROM (
        SELECT file_name, batch_date, position,
               [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                FOR f IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS fields
        FROM (
            SELECT file_name, batch_date, unnest(records) AS record,
                   generate_subscripts(records, 1) AS position
            FROM (
                SELECT *, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS records
                FROM customer_files
            )
        )
    )
)
