SELECT sku, sku_name, sku_price, product_family, price_tier FROM products
