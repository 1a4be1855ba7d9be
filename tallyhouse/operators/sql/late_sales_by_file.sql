SELECT c.source_file, split_part(c.source_file, '/', 1) AS sender, c.window_start, c.lines,
       c.late_lines, c.max_days_late, f.first_landed_at
FROM (
    SELECT source_file, window_start, count(*) AS lines,
           count(*) FILTER (WHERE sale_date < window_start) AS late_lines,
           CAST(coalesce(max(CASE WHEN sale_date < window_start
                                  THEN datediff('day', sale_date, window_start) END), 0) AS INTEGER) AS max_days_late
    FROM (SELECT *, CAST(try_strptime(regexp_extract(source_file, 'sales_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS window_start
          FROM cleaned) x
    GROUP BY source_file, window_start
) c
LEFT JOIN (SELECT source_file, min(landed_at) AS first_landed_at FROM landed_files GROUP BY source_file) f
  ON c.source_file = f.source_file
