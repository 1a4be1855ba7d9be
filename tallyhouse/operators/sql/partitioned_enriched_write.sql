SELECT sale_year, count(*) AS rows FROM enriched GROUP BY sale_year
