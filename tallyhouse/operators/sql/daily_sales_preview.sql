SELECT sale_date, channel, total_transactions, total_revenue, return_rate_pct
FROM daily_mart ORDER BY sale_date, channel COLLATE "C" LIMIT 10
