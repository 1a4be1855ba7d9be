SELECT sale_date, ev AS event_rows, ne AS non_event_rows, nu AS null_rows,
       CASE WHEN ev > ne THEN true WHEN ev < ne THEN false END AS majority
FROM (
    SELECT sale_date,
           count(*) FILTER (WHERE is_event_day) AS ev,
           count(*) FILTER (WHERE NOT is_event_day) AS ne,
           count(*) FILTER (WHERE is_event_day IS NULL) AS nu
    FROM cleaned GROUP BY sale_date
) d
WHERE ev > 0 AND ne > 0
