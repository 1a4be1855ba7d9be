SELECT channel, price_tier, n AS transactions, revenue,
       CAST(((20000 * n + total) // NULLIF(2 * total, 0)) * 0.01 AS DECIMAL(5, 2)) AS pct_of_channel
FROM (SELECT channel, price_tier, count(*) AS n, CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS revenue,
             sum(count(*)) OVER (PARTITION BY channel) AS total
      FROM enriched GROUP BY channel, price_tier) t
