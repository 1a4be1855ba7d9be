SELECT sale_year, product_family, channel,
       CAST((r1 - r0) * 0.01 AS DECIMAL(23, 2)) AS revenue_change,
       CAST(volume * 0.01 AS DECIMAL(23, 2)) AS volume_effect,
       CAST(mix * 0.01 AS DECIMAL(23, 2)) AS mix_effect,
       CAST((r1 - r0 - volume - mix) * 0.01 AS DECIMAL(23, 2)) AS value_effect
FROM (
    SELECT *,
           sign(all1 - all0) * ((2 * r0 * abs(all1 - all0) + all0) // (2 * all0)) AS volume,
           CASE WHEN n0 = 0 THEN r1
                ELSE sign(n1 * all0 - all1 * n0)
                     * ((2 * r0 * abs(n1 * all0 - all1 * n0) + n0 * all0) // (2 * n0 * all0)) END AS mix
    FROM (
        SELECT y.sale_year, s.product_family, s.channel, y.n AS all1, p.n AS all0,
               CAST(count(*) FILTER (WHERE e.sale_year = y.sale_year) AS HUGEINT) AS n1,
               CAST(count(*) FILTER (WHERE e.sale_year = p.sale_year) AS HUGEINT) AS n0,
               CAST(coalesce(sum(e.total_revenue) FILTER (WHERE e.sale_year = y.sale_year), 0) * 100 AS HUGEINT) AS r1,
               CAST(coalesce(sum(e.total_revenue) FILTER (WHERE e.sale_year = p.sale_year), 0) * 100 AS HUGEINT) AS r0
        FROM (SELECT sale_year, CAST(count(*) AS HUGEINT) AS n FROM enriched GROUP BY sale_year) y
        JOIN (SELECT sale_year, CAST(count(*) AS HUGEINT) AS n FROM enriched GROUP BY sale_year) p
          ON p.sale_year = y.sale_year - 1
        CROSS JOIN (SELECT DISTINCT product_family, channel FROM enriched) s
        JOIN enriched e ON e.product_family IS NOT DISTINCT FROM s.product_family AND e.channel = s.channel
                       AND e.sale_year IN (y.sale_year, p.sale_year)
        GROUP BY ALL
    ) c
) e
