SELECT 'sku_details_cleaned' AS table_name, (SELECT count(*) FROM products) AS rows
UNION ALL SELECT 'sales_cleaned', (SELECT count(*) FROM cleaned)
UNION ALL SELECT 'sales_enriched', (SELECT count(*) FROM enriched)
