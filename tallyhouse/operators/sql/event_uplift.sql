SELECT is_event_day,
       CAST(((2 * CAST(sum(avg_daily_txns) * 100 AS HUGEINT) + count(avg_daily_txns)) // NULLIF(2 * count(avg_daily_txns), 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_txns_per_day,
       CAST(((2 * CAST(sum(return_rate_pct) * 100 AS HUGEINT) + count(return_rate_pct)) // NULLIF(2 * count(return_rate_pct), 0)) * 0.01 AS DECIMAL(5, 2)) AS avg_return_rate_pct,
       CAST(sum(transactions) AS BIGINT) AS total_transactions,
       CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS total_revenue
FROM event_mart GROUP BY is_event_day
