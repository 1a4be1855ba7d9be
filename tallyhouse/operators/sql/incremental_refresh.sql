SELECT d.source_file, d.landed_at,
       CASE WHEN first THEN coalesce(f.lines, 0) ELSE 0 END AS new_lines,
       CASE WHEN first THEN coalesce(f.rejected, 0) ELSE 0 END AS rejected_lines,
       CASE WHEN first THEN coalesce(f.dates, 0) ELSE 0 END AS sale_dates
FROM (
    SELECT source_file, landed_at, row_number() OVER (PARTITION BY source_file ORDER BY landed_at) = 1 AS first
    FROM (
        SELECT DISTINCT source_file, landed_at FROM landed_files
        UNION ALL
        SELECT DISTINCT source_file, CAST(NULL AS TIMESTAMP) FROM sales_raw
        WHERE source_file NOT IN (SELECT source_file FROM landed_files)
    ) l
) d
LEFT JOIN (
    SELECT source_file, count(*) AS lines,
           count(*) FILTER (WHERE sale_date IS NULL OR sku IS NULL) AS rejected,
           count(DISTINCT sale_date) FILTER (WHERE sku IS NOT NULL) AS dates
    FROM parsed GROUP BY source_file
) f USING (source_file)
