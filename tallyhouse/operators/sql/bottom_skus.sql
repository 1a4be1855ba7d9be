SELECT s.sale_year, sku, sku_name, product_family, price_tier, total_revenue, return_rate_pct,
       revenue_rank_in_year
FROM sku_mart s
JOIN (SELECT sale_year, max(revenue_rank_in_year) AS worst FROM sku_mart GROUP BY sale_year) w
  ON s.sale_year = w.sale_year
WHERE revenue_rank_in_year > worst - 5
ORDER BY s.sale_year, revenue_rank_in_year DESC
