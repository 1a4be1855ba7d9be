SELECT 'bronze' AS layer, 'sales_raw' AS table_name, (SELECT count(*) FROM lines) AS rows
UNION ALL SELECT 'bronze', 'sku_details_raw', (SELECT count(*) FROM sku_raw)
UNION ALL SELECT 'silver', 'sku_details_cleaned', (SELECT count(*) FROM products)
UNION ALL SELECT 'silver', 'sales_cleaned', (SELECT count(*) FROM cleaned)
UNION ALL SELECT 'silver', 'sales_enriched', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'gold', 'daily_sales', (SELECT count(*) FROM daily_mart)
UNION ALL SELECT 'gold', 'sku_performance', (SELECT count(*) FROM sku_mart)
UNION ALL SELECT 'gold', 'city_performance', (SELECT count(*) FROM city_mart)
UNION ALL SELECT 'gold', 'event_return_analysis', (SELECT count(*) FROM event_mart)
