SELECT f.product_family, CAST(m.sale_month AS INTEGER) AS sale_month,
       count(e.sale_month) AS transactions
FROM (SELECT DISTINCT product_family FROM enriched) f
CROSS JOIN range(1, 13) m(sale_month)
LEFT JOIN enriched e
  ON e.product_family IS NOT DISTINCT FROM f.product_family AND e.sale_month = m.sale_month
GROUP BY f.product_family, m.sale_month
