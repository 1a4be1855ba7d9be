SELECT c.city, n AS transactions, revenue AS total_revenue,
       CAST(((2 * price_cents + price_n) // NULLIF(2 * price_n, 0)) * 0.01 AS DECIMAL(10, 2)) AS avg_basket_value_pkr,
       CAST(((20000 * returns + known) // NULLIF(2 * known, 0)) * 0.01 AS DECIMAL(5, 2)) AS return_rate_pct,
       top.payment_method AS top_payment_method
FROM (
    SELECT city, count(*) AS n, CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS revenue,
           CAST(sum(sku_price) * 100 AS HUGEINT) AS price_cents, count(sku_price) AS price_n,
           count(*) FILTER (WHERE is_returned) AS returns, count(is_returned) AS known
    FROM enriched GROUP BY city
) c
JOIN (
    SELECT city, payment_method,
           row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, payment_method) AS pos
    FROM enriched GROUP BY city, payment_method
) top ON top.city = c.city AND top.pos = 1
ORDER BY total_revenue DESC NULLS LAST
