SELECT month_start, CAST(year(month_start) AS INTEGER) AS sale_year, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(month_start) ORDER BY month_start) AS DECIMAL(23, 2)) AS ytd_revenue,
       CAST(sum(revenue) OVER (ORDER BY month_start) AS DECIMAL(23, 2)) AS cumulative_revenue
FROM (SELECT month_start, CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(23, 2)) AS revenue
      FROM enriched GROUP BY month_start) m
