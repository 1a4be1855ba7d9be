SELECT sku, count(*) AS transactions, count(*) FILTER (WHERE is_returned) AS returned,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM cleaned
WHERE sku NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL)
GROUP BY sku
