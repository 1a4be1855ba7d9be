SELECT source_file, sale_date, sku, channel, city, payment_method, is_returned, is_event_day,
       delivery_charges, count(*) AS copies, min(line_no) AS first_line
FROM cleaned
GROUP BY source_file, sale_date, sku, channel, city, payment_method, is_returned, is_event_day,
         delivery_charges
HAVING count(*) >= 2
