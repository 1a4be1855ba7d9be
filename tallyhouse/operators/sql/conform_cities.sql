SELECT name AS city, count(DISTINCT city) AS spellings, count(*) AS transactions,
       count(*) FILTER (WHERE city <> name) AS renamed,
       CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS total_revenue,
       CAST(rank() OVER (ORDER BY sum(total_revenue) DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM enriched
JOIN (
    SELECT city, first_value(city) OVER (
               PARTITION BY CASE WHEN city <> 'Unknown' THEN lower(trim(nfc_normalize(city))) END
               ORDER BY n DESC, city
           ) AS name
    FROM (SELECT city, count(*) AS n FROM cleaned GROUP BY city) c
) names USING (city)
GROUP BY name
