SELECT city, canonical, transactions, variants
FROM (
    SELECT city, canonical, transactions,
           count(*) OVER (PARTITION BY canonical) AS variants
    FROM (SELECT city, lower(trim(nfc_normalize(city))) AS canonical, count(*) AS transactions
          FROM cleaned WHERE city <> 'Unknown' GROUP BY city) c
) v
WHERE variants >= 2
