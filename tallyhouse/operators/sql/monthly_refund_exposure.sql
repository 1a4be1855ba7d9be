SELECT month_start, channel, n AS transactions, gross AS gross_revenue, refunds,
       CASE WHEN gross + refunds > 0 THEN
           CAST(((20000 * CAST(refunds * 100 AS HUGEINT) + CAST((gross + refunds) * 100 AS HUGEINT))
                 // NULLIF(2 * CAST((gross + refunds) * 100 AS HUGEINT), 0)) * 0.01 AS DECIMAL(5, 2))
       END AS refund_pct
FROM (SELECT month_start, channel, count(*) AS n,
             CAST(sum(gross_revenue) AS DECIMAL(23, 2)) AS gross,
             CAST(sum(refund_amount) AS DECIMAL(23, 2)) AS refunds
      FROM enriched GROUP BY month_start, channel) m
