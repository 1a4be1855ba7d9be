SELECT sender, count(*) AS files, CAST(sum(deliveries) AS BIGINT) AS deliveries,
       count(*) FILTER (WHERE deliveries > 1) AS redelivered_files,
       CAST(sign(sum(days)) * ((200 * abs(sum(days)) + count(days)) // NULLIF(2 * count(days), 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_days_to_land,
       CAST(max(days) AS INTEGER) AS max_days_to_land
FROM (
    SELECT sender, source_file, count(*) AS deliveries,
           date_diff('day',
                     CAST(try_strptime(regexp_extract(source_file, 'sales_([0-9]{8})', 1), '%Y%m%d') AS DATE),
                     CAST(min(landed_at) AS DATE)) AS days
    FROM landed_files GROUP BY sender, source_file
) f
GROUP BY sender
