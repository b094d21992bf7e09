SELECT batch_date,
       len(regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1))::INTEGER AS fields,
       replace(record, '"', '') = 'customer_id,name,email,phone' AS is_header,
       count(*) AS records, count(DISTINCT file_name) AS files
FROM (
    SELECT *, unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')) AS record
    FROM customer_files
)
GROUP BY ALL
