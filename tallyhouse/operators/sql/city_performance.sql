SELECT city, sale_year, quarter_label, transactions, total_revenue, avg_basket_pkr, return_rate_pct,
       online_pct, cash_pct, cod_pct, bank_transfer_pct, most_popular_sku, revenue_rank
FROM city_mart
