SELECT * FROM sku_mart
