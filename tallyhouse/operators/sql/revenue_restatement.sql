SELECT month_start, landed_month, transactions, revenue,
       CAST(sum(revenue) OVER (PARTITION BY month_start ORDER BY landed_month NULLS LAST) AS DECIMAL(23, 2)) AS cumulative_revenue,
       CAST(round(100 * sum(revenue) OVER (PARTITION BY month_start ORDER BY landed_month NULLS LAST)
                  / NULLIF(sum(revenue) OVER (PARTITION BY month_start), 0), 2) AS DECIMAL(12, 2)) AS reported_pct
FROM (
    SELECT e.month_start, CAST(date_trunc('month', f.landed_at) AS DATE) AS landed_month,
           count(*) AS transactions, CAST(coalesce(sum(e.total_revenue), 0) AS DECIMAL(23, 2)) AS revenue
    FROM enriched e
    LEFT JOIN (SELECT source_file, min(landed_at) AS landed_at FROM landed_files GROUP BY source_file) f
      ON e.source_file = f.source_file
    GROUP BY ALL
) m
