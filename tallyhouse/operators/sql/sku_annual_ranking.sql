SELECT sale_year, sku, n AS transactions, revenue AS total_revenue, returns,
       CAST(rank() OVER (PARTITION BY sale_year ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT sale_year, sku, count(*) AS n, CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS revenue,
             count(*) FILTER (WHERE is_returned) AS returns
      FROM enriched GROUP BY sale_year, sku) s
