SELECT is_event_day, n AS transactions, revenue AS total_revenue,
       CAST(((2 * CAST(revenue * 100 AS HUGEINT) + revenue_n) // NULLIF(2 * revenue_n, 0)) * 0.01 AS DECIMAL(13, 2)) AS avg_revenue_per_txn,
       CAST(((20000 * returns + known) // NULLIF(2 * known, 0)) * 0.01 AS DECIMAL(5, 2)) AS return_rate_pct
FROM (
    SELECT is_event_day, count(*) AS n, CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS revenue,
           count(total_revenue) AS revenue_n,
           count(*) FILTER (WHERE is_returned) AS returns, count(is_returned) AS known
    FROM enriched GROUP BY is_event_day
) e
