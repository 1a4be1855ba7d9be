SELECT month_start, CAST(year(month_start) AS INTEGER) AS sale_year,
       strftime(month_start, '%b %Y') AS month_label,
       n AS transactions, revenue AS total_revenue, returns,
       CAST(((20000 * returns + known) // NULLIF(2 * known, 0)) * 0.01 AS DECIMAL(5, 2)) AS return_rate_pct
FROM (
    SELECT month_start, count(*) AS n, CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS revenue,
           sum(CAST(is_returned AS INTEGER)) AS returns,
           count(is_returned) AS known
    FROM enriched GROUP BY month_start
) m
ORDER BY month_start
