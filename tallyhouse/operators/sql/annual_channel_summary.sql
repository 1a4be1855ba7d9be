SELECT sale_year, channel,
       CAST(sum(total_transactions) AS BIGINT) AS total_transactions,
       CAST(sum(total_units) AS BIGINT) AS total_units,
       CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS total_revenue,
       CAST(sum(gross_revenue) AS DECIMAL(23, 2)) AS gross_revenue,
       CAST(sum(total_delivery_income) AS BIGINT) AS total_delivery_income,
       CAST(sum(total_returns) AS BIGINT) AS total_returns,
       CAST(sum(total_refunds) AS DECIMAL(23, 2)) AS total_refunds,
       CAST(sum(event_day_txns) AS BIGINT) AS event_day_txns,
       avg(CAST(return_rate_pct AS DOUBLE)) AS avg_return_rate_pct,
       avg(CAST(avg_order_value AS DOUBLE)) AS avg_order_value
FROM daily_mart GROUP BY sale_year, channel ORDER BY sale_year, channel
