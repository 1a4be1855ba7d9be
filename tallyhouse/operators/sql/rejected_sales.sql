SELECT source_file, line_no, date, sku,
       CASE WHEN sale_date IS NULL THEN 'bad date' ELSE 'no sku' END AS reason
FROM parsed
WHERE sale_date IS NULL OR sku IS NULL
