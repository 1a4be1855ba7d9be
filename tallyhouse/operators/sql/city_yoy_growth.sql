SELECT y.city, y.sale_year, y.n AS transactions, y.revenue,
       CAST(((20000 * y.online + y.n) // NULLIF(2 * y.n, 0)) * 0.01 AS DECIMAL(5, 2)) AS online_pct,
       CASE WHEN p.revenue > 0 THEN
           CAST(sign(y.revenue - p.revenue) * ((2 * 10000 * abs(CAST((y.revenue - p.revenue) * 100 AS HUGEINT)) + CAST(p.revenue * 100 AS HUGEINT)) // NULLIF(2 * CAST(p.revenue * 100 AS HUGEINT), 0)) * 0.01 AS DECIMAL(12, 2))
       END AS revenue_growth_pct
FROM (
    SELECT city, sale_year, count(*) AS n, CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS revenue,
           count(*) FILTER (WHERE channel = 'Online') AS online
    FROM enriched GROUP BY city, sale_year
) y
LEFT JOIN (SELECT city, sale_year, sum(total_revenue) AS revenue FROM enriched GROUP BY city, sale_year) p
  ON p.city = y.city AND p.sale_year = y.sale_year - 1
