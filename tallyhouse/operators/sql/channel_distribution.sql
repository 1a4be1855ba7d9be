SELECT channel, n AS transactions,
       CAST(((20000 * n + total) // NULLIF(2 * total, 0)) * 0.01 AS DECIMAL(5, 2)) AS pct_of_total,
       revenue AS total_revenue,
       CAST((2 * price_cents + 100 * price_n) // NULLIF(200 * price_n, 0) AS DECIMAL(10, 0)) AS avg_price_pkr
FROM (
    SELECT channel, count(*) AS n, CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS revenue,
           CAST(sum(sku_price) * 100 AS HUGEINT) AS price_cents, count(sku_price) AS price_n,
           sum(count(*)) OVER () AS total
    FROM enriched GROUP BY channel
) c
ORDER BY transactions DESC
