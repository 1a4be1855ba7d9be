SELECT sale_date, channel, total_transactions, total_revenue, total_returns, total_refunds,
       return_rate_pct, avg_order_value
FROM daily_mart
