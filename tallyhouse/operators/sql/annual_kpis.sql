SELECT y.sale_year, y.n AS transactions, y.revenue, y.returns,
       CAST(((20000 * y.returns + y.known) // NULLIF(2 * y.known, 0)) * 0.01 AS DECIMAL(5, 2)) AS return_rate_pct,
       CASE WHEN p.revenue > 0 THEN
           CAST(sign(y.revenue - p.revenue) * ((2 * 10000 * abs(CAST((y.revenue - p.revenue) * 100 AS HUGEINT)) + CAST(p.revenue * 100 AS HUGEINT)) // NULLIF(2 * CAST(p.revenue * 100 AS HUGEINT), 0)) * 0.01 AS DECIMAL(12, 2))
       END AS revenue_growth_pct
FROM (
    SELECT sale_year, count(*) AS n, CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS revenue,
           count(*) FILTER (WHERE is_returned) AS returns, count(is_returned) AS known
    FROM enriched GROUP BY sale_year
) y
LEFT JOIN (SELECT sale_year, sum(total_revenue) AS revenue FROM enriched GROUP BY sale_year) p
  ON p.sale_year = y.sale_year - 1
