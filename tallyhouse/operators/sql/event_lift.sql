WITH by_date AS (
    SELECT sale_date, coalesce(sum(total_revenue), 0) AS revenue,
           count(*) FILTER (WHERE is_event_day) > count(*) FILTER (WHERE NOT is_event_day) AS is_event
    FROM enriched GROUP BY sale_date
)
SELECT min(sale_date) AS event_start, max(sale_date) AS event_end, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(revenue) AS DECIMAL(23, 2)) AS revenue,
       CASE WHEN count(expected) = count(*) THEN sum(expected) END AS expected_revenue,
       CASE WHEN count(expected) = count(*)
            THEN 100 * (CAST(sum(revenue) AS DOUBLE) - sum(expected)) / NULLIF(sum(expected), 0) END AS lift_pct
FROM (
    SELECT e.sale_date, e.revenue, e.sale_date - CAST(row_number() OVER (ORDER BY e.sale_date) AS INTEGER) AS run,
           (SELECT avg(o.revenue) FROM by_date o
            WHERE NOT o.is_event AND dayofweek(o.sale_date) = dayofweek(e.sale_date)
              AND abs(o.sale_date - e.sale_date) <= 28) AS expected
    FROM by_date e WHERE e.is_event
) d
GROUP BY run
