SELECT q.city, q.sale_year, q.quarter_label, q.transactions, q.total_revenue, q.avg_basket_pkr,
       q.return_rate_pct, q.online_pct, q.cash_pct, q.cod_pct, q.bank_transfer_pct,
       t.most_popular_sku,
       CAST(rank() OVER (PARTITION BY q.sale_year ORDER BY q.total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM city_quarters q
LEFT JOIN (SELECT city, sale_year, min(sku_name) AS most_popular_sku
           FROM city_top WHERE sku_rank = 1 GROUP BY city, sale_year) t
  ON q.city = t.city AND q.sale_year = t.sale_year
