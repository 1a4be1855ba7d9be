SELECT city, n AS transactions, revenue AS total_revenue,
       CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       CAST(((20000 * instore + n) // NULLIF(2 * n, 0)) * 0.01 AS DECIMAL(5, 2)) AS instore_pct,
       CAST(((20000 * online + n) // NULLIF(2 * n, 0)) * 0.01 AS DECIMAL(5, 2)) AS online_pct
FROM (
    SELECT city, count(*) AS n, CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS revenue,
           count(*) FILTER (WHERE channel = 'In-Store') AS instore,
           count(*) FILTER (WHERE channel = 'Online') AS online
    FROM enriched GROUP BY city
) c
