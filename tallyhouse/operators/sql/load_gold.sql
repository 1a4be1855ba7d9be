SELECT 'daily_sales' AS table_name, (SELECT count(*) FROM daily_mart) AS rows
UNION ALL SELECT 'sku_performance', (SELECT count(*) FROM sku_mart)
UNION ALL SELECT 'city_performance', (SELECT count(*) FROM city_mart)
UNION ALL SELECT 'event_return_analysis', (SELECT count(*) FROM event_mart)
