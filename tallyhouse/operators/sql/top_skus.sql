SELECT sale_year, sku, sku_name, product_family, price_tier, total_revenue, return_rate_pct,
       revenue_rank_in_year
FROM sku_mart WHERE revenue_rank_in_year <= 5
ORDER BY sale_year, revenue_rank_in_year
