SELECT day_type, channel, count(DISTINCT sale_date) AS days, count(*) AS transactions,
       CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS total_revenue,
       CAST(((200 * count(*) + count(DISTINCT sale_date)) // NULLIF(2 * count(DISTINCT sale_date), 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_daily_txns,
       CAST(((20000 * count(*) FILTER (WHERE is_returned) + count(is_returned)) // NULLIF(2 * count(is_returned), 0)) * 0.01 AS DECIMAL(5, 2)) AS return_rate_pct
FROM enriched GROUP BY day_type, channel
