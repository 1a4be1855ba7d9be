SELECT is_event_day, is_returned, n AS count,
       CAST(((20000 * n + group_n) // NULLIF(2 * group_n, 0)) * 0.01 AS DECIMAL(5, 2)) AS pct_within_event_group
FROM (
    SELECT is_event_day, is_returned, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY is_event_day) AS group_n
    FROM enriched GROUP BY is_event_day, is_returned
) x
ORDER BY is_event_day NULLS FIRST, is_returned NULLS FIRST
