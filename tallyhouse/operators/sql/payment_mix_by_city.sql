SELECT city, payment_method, n AS transactions,
       CAST(((20000 * n + total) // NULLIF(2 * total, 0)) * 0.01 AS DECIMAL(5, 2)) AS pct,
       CAST(rank() OVER (PARTITION BY city ORDER BY n DESC) AS INTEGER) AS method_rank
FROM (SELECT city, payment_method, count(*) AS n, sum(count(*)) OVER (PARTITION BY city) AS total
      FROM enriched GROUP BY city, payment_method) p
