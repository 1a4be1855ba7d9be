SELECT source_file, status, status IN ('ok', 'unknown') AS published, lines,
       coalesce(transactions, 0) AS transactions, total_revenue
FROM (
    SELECT r.source_file, r.lines,
           CASE WHEN l.source_file IS NULL THEN 'unlisted'
                WHEN l.declared_rows IS NULL THEN 'unknown'
                WHEN r.lines < l.declared_rows THEN 'short'
                WHEN r.lines > l.declared_rows THEN 'over'
                ELSE 'ok' END AS status
    FROM (SELECT source_file, count(DISTINCT line_no) AS lines FROM sales_raw GROUP BY source_file) r
    LEFT JOIN (SELECT source_file, arg_min(declared_rows, landed_at) AS declared_rows FROM landed_files GROUP BY source_file) l
      USING (source_file)
) f
LEFT JOIN (
    SELECT source_file, count(*) AS transactions, CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS total_revenue
    FROM enriched GROUP BY source_file
) e USING (source_file)
