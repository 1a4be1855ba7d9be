SELECT city,
       count(*) FILTER (WHERE payment_method = 'Cash') AS cash_txns,
       count(*) FILTER (WHERE payment_method = 'Card') AS card_txns,
       count(*) FILTER (WHERE payment_method = 'COD') AS cod_txns,
       count(*) FILTER (WHERE payment_method = 'Bank Transfer') AS bt_txns
FROM enriched GROUP BY city ORDER BY city
