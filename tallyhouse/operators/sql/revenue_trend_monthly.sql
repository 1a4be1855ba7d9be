SELECT month_start, channel, count(*) AS transactions,
       CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS revenue
FROM enriched GROUP BY month_start, channel
