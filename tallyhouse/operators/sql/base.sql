-- Shared definitions for the reference queries (DuckDB dialect), over the
-- landed tables sales_raw, sku_raw and landed_files.
lines AS (
    SELECT DISTINCT source_file, line_no, date, sku, channel, city, payment_method,
           return_flag, event_flag, delivery_charges
    FROM sales_raw
),
products AS (
    SELECT sku, sku_name, sku_price,
           CASE
               WHEN num BETWEEN 1 AND 2 THEN 'Charger'
               WHEN num BETWEEN 3 AND 4 THEN 'Mouse'
               WHEN num BETWEEN 5 AND 6 THEN 'Earbuds'
               WHEN num BETWEEN 7 AND 8 THEN 'Speaker'
               WHEN num BETWEEN 9 AND 10 THEN 'Power Bank'
               WHEN num BETWEEN 11 AND 13 THEN 'Smartwatch'
               WHEN num BETWEEN 14 AND 15 THEN 'Fitness Band'
               WHEN num BETWEEN 16 AND 17 THEN 'Headphones'
               WHEN num BETWEEN 18 AND 19 THEN 'USB Hub'
               WHEN num = 20 THEN 'Desk Lamp'
               ELSE 'Unknown'
           END AS product_family,
           CASE WHEN sku_price < 3000 THEN 'Budget'
                WHEN sku_price < 8000 THEN 'Mid-Range'
                ELSE 'Premium' END AS price_tier
    FROM (
        SELECT upper(rtrim(sku)) AS sku, sku_name,
               CAST(replace(sku_price, ',', '') AS DECIMAL(10, 2)) AS sku_price,
               CASE WHEN regexp_full_match(upper(rtrim(sku)), 'SKU[0-9]{4}')
                    THEN CAST(substr(upper(rtrim(sku)), 4) AS INTEGER) END AS num
        FROM sku_raw
    ) p
),
parsed AS (
    SELECT *,
           CASE
               WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
               WHEN regexp_full_match(date, '[0-9]{8}')
                   THEN CAST(try_strptime(date, '%Y%m%d') AS DATE)
               WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE)
           END AS sale_date
    FROM lines
),
labelled AS (
    SELECT source_file, line_no, sale_date,
           upper(rtrim(sku)) AS sku,
           CASE lower(rtrim(channel)) WHEN 'online' THEN 'Online'
                                      WHEN 'instore' THEN 'In-Store'
                                      ELSE 'Unknown' END AS channel,
           coalesce(rtrim(city), 'Unknown') AS city,
           CASE lower(rtrim(payment_method)) WHEN 'cash' THEN 'Cash'
                                             WHEN 'card' THEN 'Card'
                                             WHEN 'cod' THEN 'COD'
                                             WHEN 'bt' THEN 'Bank Transfer'
                                             ELSE 'Other' END AS payment_method,
           CASE WHEN return_flag IS NULL THEN NULL
                ELSE lower(trim(return_flag)) IN ('1', 'true') END AS is_returned,
           CASE WHEN event_flag IS NULL THEN NULL
                ELSE lower(trim(event_flag)) IN ('1', 'true') END AS is_event_day,
           CASE WHEN delivery_charges IS NULL THEN NULL
                WHEN trim(delivery_charges) = '' THEN 0
                ELSE CAST(trim(delivery_charges) AS INTEGER) END AS delivery_charges
    FROM parsed
    WHERE sale_date IS NOT NULL AND sku IS NOT NULL
),
cleaned AS (
    SELECT source_file, line_no, sale_date,
           CAST(year(sale_date) AS INTEGER) AS sale_year,
           CAST(month(sale_date) AS INTEGER) AS sale_month,
           CAST(dayofyear(sale_date) AS INTEGER) AS day_of_year,
           CAST(dayofweek(sale_date) + 1 AS INTEGER) AS day_of_week,
           CAST(quarter(sale_date) AS INTEGER) AS sale_quarter,
           CASE WHEN dayofweek(sale_date) = 0 THEN CAST(sale_date + 1 AS DATE)
                ELSE CAST(date_trunc('week', sale_date) AS DATE) END AS week_start,
           CAST(date_trunc('month', sale_date) AS DATE) AS month_start,
           CAST(date_trunc('quarter', sale_date) AS DATE) AS quarter_start,
           'Q' || quarter(sale_date) || ' ' || year(sale_date) AS quarter_label,
           CASE WHEN dayofweek(sale_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
           sku, channel, city, payment_method, is_returned, is_event_day, delivery_charges,
           CASE WHEN (channel = 'In-Store' AND delivery_charges IS NOT NULL AND delivery_charges <> 0)
                  OR (channel = 'Online' AND delivery_charges IS NOT NULL AND delivery_charges <> 500)
                THEN 1 ELSE 0 END AS delivery_anomaly,
           CASE WHEN channel = 'In-Store' AND payment_method = 'COD' THEN 1 ELSE 0 END AS cod_instore_anomaly
    FROM labelled
),
enriched AS (
    SELECT c.source_file, c.line_no, c.sale_date, c.sale_year, c.sale_month, c.sale_quarter,
           c.day_of_week, c.day_type, c.week_start, c.month_start, c.quarter_start, c.quarter_label,
           c.sku, p.sku_name, p.product_family, p.price_tier, p.sku_price,
           c.channel, c.city, c.payment_method, c.is_returned, c.is_event_day, c.delivery_charges,
           CAST(CASE WHEN c.is_returned THEN 0 ELSE p.sku_price END AS DECIMAL(13, 2)) AS gross_revenue,
           CAST(CASE WHEN c.is_returned THEN 0 ELSE p.sku_price + c.delivery_charges END AS DECIMAL(13, 2)) AS total_revenue,
           CAST(CASE WHEN c.is_returned THEN p.sku_price ELSE 0 END AS DECIMAL(13, 2)) AS refund_amount,
           1 AS units_sold
    FROM cleaned c LEFT JOIN products p ON c.sku = p.sku
),
daily_mart AS (
    SELECT sale_date,
           CAST(year(sale_date) AS INTEGER) AS sale_year,
           CAST(month(sale_date) AS INTEGER) AS sale_month,
           'Q' || quarter(sale_date) || ' ' || year(sale_date) AS quarter_label,
           CASE WHEN dayofweek(sale_date) = 0 THEN CAST(sale_date + 1 AS DATE)
                ELSE CAST(date_trunc('week', sale_date) AS DATE) END AS week_start,
           CASE WHEN dayofweek(sale_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
           channel,
           n AS total_transactions,
           units AS total_units,
           revenue AS total_revenue,
           gross AS gross_revenue,
           delivery AS total_delivery_income,
           returns AS total_returns,
           refunds AS total_refunds,
           CAST(((20000 * returns + n) // NULLIF(2 * n, 0)) * 0.01 AS DECIMAL(5, 2)) AS return_rate_pct,
           event_n AS event_day_txns,
           CAST(((2 * CAST(revenue * 100 AS HUGEINT) + revenue_n) // NULLIF(2 * revenue_n, 0)) * 0.01 AS DECIMAL(13, 2)) AS avg_order_value
    FROM (
        SELECT sale_date, channel,
               count(*) AS n,
               CAST(sum(units_sold) AS BIGINT) AS units,
               CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS revenue,
               CAST(sum(gross_revenue) AS DECIMAL(23, 2)) AS gross,
               CAST(sum(delivery_charges) AS BIGINT) AS delivery,
               CAST(sum(CAST(is_returned AS INTEGER)) AS BIGINT) AS returns,
               CAST(sum(refund_amount) AS DECIMAL(23, 2)) AS refunds,
               count(*) FILTER (WHERE is_event_day) AS event_n,
               count(total_revenue) AS revenue_n
        FROM enriched GROUP BY sale_date, channel
    ) d
),
sku_quarters AS (
    SELECT sku, sku_name, product_family, price_tier, sku_price,
           CAST(year(quarter_start) AS INTEGER) AS sale_year,
           'Q' || quarter(quarter_start) || ' ' || year(quarter_start) AS quarter_label,
           count(*) AS total_transactions,
           CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS total_revenue,
           CAST(sum(CAST(is_returned AS INTEGER)) AS BIGINT) AS returns,
           CAST(sum(refund_amount) AS DECIMAL(23, 2)) AS total_refund_cost,
           count(*) FILTER (WHERE channel = 'Online') AS online_units,
           count(*) FILTER (WHERE channel = 'In-Store') AS instore_units,
           count(*) FILTER (WHERE is_event_day) AS event_day_units,
           count(*) FILTER (WHERE NOT is_event_day) AS non_event_units
    FROM enriched
    GROUP BY sku, sku_name, product_family, price_tier, sku_price, quarter_start
),
sku_mart AS (
    SELECT sku, sku_name, product_family, price_tier, sku_price, sale_year, quarter_label,
           total_transactions, total_revenue, returns,
           CAST(((20000 * returns + total_transactions) // NULLIF(2 * total_transactions, 0)) * 0.01 AS DECIMAL(5, 2)) AS return_rate_pct,
           total_refund_cost, online_units, instore_units, event_day_units, non_event_units,
           CAST(rank() OVER (PARTITION BY sale_year ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank_in_year
    FROM sku_quarters
),
city_top AS (
    SELECT city, sale_year, sku_name, sales,
           CAST(rank() OVER (PARTITION BY city, sale_year ORDER BY sales DESC) AS INTEGER) AS sku_rank
    FROM (SELECT city, sale_year, sku_name, count(*) AS sales
          FROM enriched GROUP BY city, sale_year, sku_name) t
),
city_quarters AS (
    SELECT city, CAST(year(quarter_start) AS INTEGER) AS sale_year,
           'Q' || quarter(quarter_start) || ' ' || year(quarter_start) AS quarter_label,
           count(*) AS transactions,
           CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS total_revenue,
           CAST((2 * CAST(sum(sku_price) * 100 AS HUGEINT) + 100 * count(sku_price)) // NULLIF(200 * count(sku_price), 0) AS DECIMAL(10, 0)) AS avg_basket_pkr,
           CAST(((20000 * sum(CAST(is_returned AS INTEGER)) + count(*)) // NULLIF(2 * count(*), 0)) * 0.01 AS DECIMAL(5, 2)) AS return_rate_pct,
           CAST(((20000 * count(*) FILTER (WHERE channel = 'Online') + count(*)) // NULLIF(2 * count(*), 0)) * 0.01 AS DECIMAL(5, 2)) AS online_pct,
           CAST(((20000 * count(*) FILTER (WHERE payment_method = 'Cash') + count(*)) // NULLIF(2 * count(*), 0)) * 0.01 AS DECIMAL(5, 2)) AS cash_pct,
           CAST(((20000 * count(*) FILTER (WHERE payment_method = 'COD') + count(*)) // NULLIF(2 * count(*), 0)) * 0.01 AS DECIMAL(5, 2)) AS cod_pct,
           CAST(((20000 * count(*) FILTER (WHERE payment_method = 'Bank Transfer') + count(*)) // NULLIF(2 * count(*), 0)) * 0.01 AS DECIMAL(5, 2)) AS bank_transfer_pct
    FROM enriched GROUP BY city, quarter_start
),
city_mart AS (
    SELECT q.*, t.sku_name AS most_popular_sku,
           CAST(rank() OVER (PARTITION BY q.sale_year ORDER BY q.total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
    FROM city_quarters q
    LEFT JOIN (SELECT city, sale_year, sku_name FROM city_top WHERE sku_rank = 1) t
      ON q.city = t.city AND q.sale_year = t.sale_year
),
event_groups AS (
    SELECT is_event_day, product_family, channel, city,
           count(*) AS transactions,
           CAST(sum(total_revenue) AS DECIMAL(23, 2)) AS total_revenue,
           count(total_revenue) AS revenue_n,
           CAST(sum(CAST(is_returned AS INTEGER)) AS BIGINT) AS returned,
           count(DISTINCT sale_date) AS days
    FROM enriched GROUP BY is_event_day, product_family, channel, city
),
event_mart AS (
    SELECT is_event_day, product_family, channel, city, transactions, total_revenue, returned,
           CAST(((20000 * returned + transactions) // NULLIF(2 * transactions, 0)) * 0.01 AS DECIMAL(5, 2)) AS return_rate_pct,
           CAST(((2 * CAST(total_revenue * 100 AS HUGEINT) + revenue_n) // NULLIF(2 * revenue_n, 0)) * 0.01 AS DECIMAL(13, 2)) AS avg_order_value,
           CAST(((200 * transactions + days) // NULLIF(2 * days, 0)) * 0.01 AS DECIMAL(12, 2)) AS avg_daily_txns
    FROM event_groups
)
