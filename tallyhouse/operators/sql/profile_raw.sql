SELECT count(*) AS total_rows,
       count(DISTINCT upper(rtrim(date))) AS unique_dates,
       count(DISTINCT upper(rtrim(sku))) AS unique_skus,
       count(DISTINCT upper(rtrim(city))) AS unique_cities,
       count(*) FILTER (WHERE date IS NULL) AS null_date,
       count(*) FILTER (WHERE sku IS NULL) AS null_sku,
       count(*) FILTER (WHERE city IS NULL) AS null_city,
       count(*) FILTER (WHERE payment_method IS NULL) AS null_payment,
       min(date COLLATE "C") AS earliest_date,
       max(date COLLATE "C") AS latest_date
FROM lines
