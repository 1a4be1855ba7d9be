SELECT coalesce(l.source_file, p.source_file) AS source_file,
       coalesce(l.deliveries, 0) AS deliveries,
       l.first_landed_at,
       l.declared_rows,
       coalesce(p.lines, 0) AS lines,
       coalesce(p.raw_rows, 0) - coalesce(p.lines, 0) AS repeated_lines,
       CASE WHEN coalesce(l.deliveries, 0) = 0 THEN 'unlisted'
            WHEN coalesce(p.lines, 0) = 0 THEN 'missing'
            WHEN l.declared_rows IS NULL THEN 'unknown'
            WHEN p.lines < l.declared_rows THEN 'short'
            WHEN p.lines > l.declared_rows THEN 'over'
            ELSE 'ok' END AS status
FROM (
    SELECT source_file, count(*) AS deliveries, min(landed_at) AS first_landed_at,
           arg_min(declared_rows, landed_at) AS declared_rows
    FROM landed_files GROUP BY source_file
) l
FULL OUTER JOIN (
    SELECT source_file, count(DISTINCT line_no) AS lines, count(*) AS raw_rows
    FROM sales_raw GROUP BY source_file
) p ON l.source_file = p.source_file
