SELECT product_family, ev AS return_rate_event_day, ne AS return_rate_non_event,
       CAST(ev - ne AS DECIMAL(6, 2)) AS return_rate_uplift
FROM (
    SELECT product_family,
           max(return_rate_pct) FILTER (WHERE is_event_day) AS ev,
           max(return_rate_pct) FILTER (WHERE NOT is_event_day) AS ne
    FROM event_mart GROUP BY product_family
) f
ORDER BY return_rate_uplift DESC NULLS LAST
