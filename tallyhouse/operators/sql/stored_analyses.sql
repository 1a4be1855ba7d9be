SELECT 'channel_distribution' AS report, 'sales_enriched' AS source_table, count(DISTINCT channel) AS rows FROM enriched
UNION ALL SELECT 'monthly_trend', 'sales_enriched', count(DISTINCT month_start) FROM enriched
UNION ALL SELECT 'returns_by_family_tier', 'sales_enriched', (SELECT count(*) FROM (SELECT DISTINCT product_family, price_tier FROM enriched))
UNION ALL SELECT 'net_negative_segments', 'sales_enriched', (SELECT count(*) FROM (
    SELECT product_family, city FROM enriched GROUP BY ALL HAVING sum(refund_amount) >= sum(gross_revenue)))
UNION ALL SELECT 'event_impact', 'sales_enriched', (SELECT count(*) FROM (SELECT DISTINCT is_event_day FROM enriched))
UNION ALL SELECT 'city_ranking', 'sales_enriched', count(DISTINCT city) FROM enriched
UNION ALL SELECT 'event_return_crosstab', 'sales_enriched', (SELECT count(*) FROM (SELECT DISTINCT is_event_day, is_returned FROM enriched))
UNION ALL SELECT 'payment_by_city', 'sales_enriched', count(DISTINCT city) FROM enriched
UNION ALL SELECT 'annual_channel_summary', 'daily_sales', (SELECT count(*) FROM (SELECT DISTINCT sale_year, channel FROM daily_mart))
UNION ALL SELECT 'monthly_channel_summary', 'daily_sales', (SELECT count(*) FROM (SELECT DISTINCT sale_year, sale_month, channel FROM daily_mart))
UNION ALL SELECT 'top_skus', 'sku_performance', (SELECT count(*) FROM sku_mart WHERE revenue_rank_in_year <= 5)
UNION ALL SELECT 'bottom_skus', 'sku_performance', (SELECT count(*) FROM sku_mart
    JOIN (SELECT sale_year, max(revenue_rank_in_year) AS last FROM sku_mart GROUP BY sale_year) l USING (sale_year)
    WHERE revenue_rank_in_year > last - 5)
UNION ALL SELECT 'city_leaderboard', 'city_performance', (SELECT count(*) FROM city_mart)
UNION ALL SELECT 'event_uplift', 'event_return_analysis', (SELECT count(*) FROM (SELECT DISTINCT is_event_day FROM event_mart))
UNION ALL SELECT 'family_return_uplift', 'event_return_analysis', (SELECT count(*) FROM (SELECT DISTINCT product_family FROM event_mart))
