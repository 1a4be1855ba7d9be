SELECT source_file, line_no, sale_date, sku, channel, city, payment_method, delivery_charges,
       CASE WHEN channel = 'In-Store' AND delivery_charges IS NOT NULL AND delivery_charges <> 0
                THEN 'In-store order has non-zero delivery charge'
            WHEN channel = 'Online' AND delivery_charges IS NOT NULL AND delivery_charges <> 500
                THEN 'Online order has unexpected delivery charge'
            ELSE 'COD payment used for in-store transaction' END AS anomaly_reason
FROM cleaned
WHERE delivery_anomaly = 1 OR cod_instore_anomaly = 1
