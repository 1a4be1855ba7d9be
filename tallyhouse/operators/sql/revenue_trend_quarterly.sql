SELECT quarter_start, 'Q' || quarter(quarter_start) || ' ' || year(quarter_start) AS quarter_label,
       channel, count(*) AS transactions, CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS revenue
FROM enriched GROUP BY quarter_start, channel
