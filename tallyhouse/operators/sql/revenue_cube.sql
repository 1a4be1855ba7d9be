SELECT sale_year, channel, product_family,
       CAST(grouping(sale_year, channel, product_family) AS INTEGER) AS grouping_level,
       count(*) AS transactions,
       CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS revenue,
       count(*) FILTER (WHERE is_returned) AS returns
FROM enriched
GROUP BY CUBE (sale_year, channel, product_family)
