SELECT product_family, sku, sku_name, n AS transactions, revenue,
       CASE WHEN fam > 0 THEN CAST(((2 * 10000 * rev_cents + fam_cents) // NULLIF(2 * fam_cents, 0)) * 0.01 AS DECIMAL(5, 2)) END AS pct_of_family,
       CASE WHEN total > 0 THEN CAST(((2 * 10000 * rev_cents + total_cents) // NULLIF(2 * total_cents, 0)) * 0.01 AS DECIMAL(5, 2)) END AS pct_of_total
FROM (
    SELECT product_family, sku, sku_name, n, revenue,
           CAST(revenue * 100 AS HUGEINT) AS rev_cents,
           fam, CAST(fam * 100 AS HUGEINT) AS fam_cents,
           total, CAST(total * 100 AS HUGEINT) AS total_cents
    FROM (
        SELECT product_family, sku, sku_name, count(*) AS n,
               CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS revenue,
               sum(sum(total_revenue)) OVER (PARTITION BY product_family) AS fam,
               sum(sum(total_revenue)) OVER () AS total
        FROM enriched GROUP BY product_family, sku, sku_name
    ) g
) s
