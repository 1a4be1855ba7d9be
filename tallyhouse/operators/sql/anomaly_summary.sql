SELECT anomaly_reason, n AS occurrences,
       CAST(((2000000 * n + total) // NULLIF(2 * total, 0)) * 0.0001 AS DECIMAL(7, 4)) AS pct_of_total
FROM (
    SELECT CASE WHEN channel = 'In-Store' AND delivery_charges IS NOT NULL AND delivery_charges <> 0
                    THEN 'In-store order has non-zero delivery charge'
                WHEN channel = 'Online' AND delivery_charges IS NOT NULL AND delivery_charges <> 500
                    THEN 'Online order has unexpected delivery charge'
                ELSE 'COD payment used for in-store transaction' END AS anomaly_reason,
           count(*) AS n
    FROM cleaned WHERE delivery_anomaly = 1 OR cod_instore_anomaly = 1
    GROUP BY 1
) a, (SELECT count(*) AS total FROM cleaned) t
ORDER BY occurrences DESC
