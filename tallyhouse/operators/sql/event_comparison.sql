SELECT ev_n AS event_transactions, ne_n AS non_event_transactions,
       ev_rev AS event_revenue, ne_rev AS non_event_revenue,
       ev_ref AS event_refunds, ne_ref AS non_event_refunds,
       CAST(((20000 * ev_ret + ev_known) // NULLIF(2 * ev_known, 0)) * 0.01 AS DECIMAL(5, 2)) AS event_return_rate_pct,
       CAST(((20000 * ne_ret + ne_known) // NULLIF(2 * ne_known, 0)) * 0.01 AS DECIMAL(5, 2)) AS non_event_return_rate_pct,
       CASE WHEN ev_known > 0 AND ne_known > 0 AND ne_ret > 0 THEN
           CAST(sign(ev_ret * ne_known - ev_known * ne_ret)
                * ((2 * 10000 * abs(CAST(ev_ret AS HUGEINT) * ne_known - CAST(ev_known AS HUGEINT) * ne_ret)
                    + CAST(ev_known AS HUGEINT) * ne_ret) // NULLIF(2 * CAST(ev_known AS HUGEINT) * ne_ret, 0)) * 0.01 AS DECIMAL(12, 2))
       END AS return_rate_uplift_pct
FROM (
    SELECT count(*) FILTER (WHERE is_event_day) AS ev_n,
           count(*) FILTER (WHERE NOT is_event_day) AS ne_n,
           CAST(sum(total_revenue) FILTER (WHERE is_event_day) AS DECIMAL(23, 2)) AS ev_rev,
           CAST(sum(total_revenue) FILTER (WHERE NOT is_event_day) AS DECIMAL(23, 2)) AS ne_rev,
           CAST(sum(refund_amount) FILTER (WHERE is_event_day) AS DECIMAL(23, 2)) AS ev_ref,
           CAST(sum(refund_amount) FILTER (WHERE NOT is_event_day) AS DECIMAL(23, 2)) AS ne_ref,
           count(*) FILTER (WHERE is_event_day AND is_returned) AS ev_ret,
           count(is_returned) FILTER (WHERE is_event_day) AS ev_known,
           count(*) FILTER (WHERE NOT is_event_day AND is_returned) AS ne_ret,
           count(is_returned) FILTER (WHERE NOT is_event_day) AS ne_known
    FROM enriched WHERE is_event_day IS NOT NULL
) s
