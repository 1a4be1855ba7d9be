SELECT channel, payment_method, n AS transactions,
       CAST(((20000 * n + total) // NULLIF(2 * total, 0)) * 0.01 AS DECIMAL(5, 2)) AS pct,
       CAST(rank() OVER (PARTITION BY channel ORDER BY n DESC) AS INTEGER) AS method_rank
FROM (SELECT channel, payment_method, count(*) AS n, sum(count(*)) OVER (PARTITION BY channel) AS total
      FROM enriched GROUP BY channel, payment_method) p
