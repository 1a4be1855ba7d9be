SELECT sender, fault, CAST(sales AS BIGINT) AS sales, sales * mean AS estimated_revenue
FROM (
    SELECT split_part(source_file, '/', 1) AS sender, 'not received' AS fault, sum(greatest(declared_rows - lines, 0)) AS sales
    FROM (
        SELECT l.source_file, l.declared_rows, count(DISTINCT r.line_no) AS lines
        FROM (SELECT source_file, arg_min(declared_rows, landed_at) AS declared_rows FROM landed_files GROUP BY source_file) l
        LEFT JOIN sales_raw r ON r.source_file = l.source_file
        GROUP BY ALL
    ) f
    GROUP BY ALL
    UNION ALL
    SELECT split_part(source_file, '/', 1), 'rejected', count(*) FROM parsed WHERE sale_date IS NULL OR sku IS NULL GROUP BY ALL
    UNION ALL
    SELECT split_part(source_file, '/', 1),
           CASE WHEN sku NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL) THEN 'unknown product'
                WHEN sku_price IS NULL THEN 'no price' ELSE 'no delivery charge' END,
           count(*)
    FROM enriched WHERE sku_price IS NULL OR delivery_charges IS NULL GROUP BY ALL
) faults
LEFT JOIN (
    SELECT split_part(source_file, '/', 1) AS sender, avg(CAST(total_revenue AS DOUBLE)) AS mean
    FROM enriched WHERE sku_price IS NOT NULL AND delivery_charges IS NOT NULL GROUP BY ALL
) worth USING (sender)
WHERE sales > 0
