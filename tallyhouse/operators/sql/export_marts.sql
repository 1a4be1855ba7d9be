SELECT 'daily_sales' AS mart, (SELECT count(*) FROM daily_mart) AS rows, 17 AS columns
UNION ALL SELECT 'sku_performance', (SELECT count(*) FROM sku_mart), 17
UNION ALL SELECT 'city_performance', (SELECT count(*) FROM city_mart), 13
UNION ALL SELECT 'event_return_analysis', (SELECT count(*) FROM event_mart), 10
