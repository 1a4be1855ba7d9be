SELECT CAST(last_month + to_months(CAST(k AS INTEGER)) AS DATE) AS month_start,
       a + b * CAST(date_diff('month', first_month, last_month + to_months(CAST(k AS INTEGER))) AS DOUBLE) AS forecast_revenue
FROM (
    SELECT min(month_start) AS first_month, max(month_start) AS last_month,
           regr_slope(CAST(revenue AS DOUBLE), CAST(t AS DOUBLE)) AS b,
           regr_intercept(CAST(revenue AS DOUBLE), CAST(t AS DOUBLE)) AS a
    FROM (
        SELECT month_start, sum(total_revenue) AS revenue,
               date_diff('month', min(month_start) OVER (), month_start) AS t
        FROM enriched GROUP BY month_start
    ) m
) f, range(1, 13) r(k)
WHERE b IS NOT NULL
