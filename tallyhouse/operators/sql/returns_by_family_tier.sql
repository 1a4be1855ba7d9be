SELECT product_family, price_tier, n AS total_units, returned AS returned_units,
       CAST(((20000 * returned + n) // NULLIF(2 * n, 0)) * 0.01 AS DECIMAL(5, 2)) AS return_rate_pct,
       refunds AS total_refund_value
FROM (
    SELECT product_family, price_tier, count(*) AS n,
           CAST(sum(CAST(is_returned AS INTEGER)) AS BIGINT) AS returned,
           CAST(sum(refund_amount) AS DECIMAL(23, 2)) AS refunds
    FROM enriched GROUP BY product_family, price_tier
) r
ORDER BY return_rate_pct DESC NULLS LAST
