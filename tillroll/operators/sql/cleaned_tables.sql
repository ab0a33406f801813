-- Cleaning and enrichment restated as DuckDB CTEs over the raw tables
-- (customers, products, inventory, pos_transactions). Used only to test the Spark code.
WITH
tx_dedup AS (
  SELECT DISTINCT transaction_id, transaction_date, customer_id, product_id, quantity, unit_price,
         store_location, is_holiday
  FROM pos_transactions),
tx_dense AS (
  SELECT * FROM tx_dedup
  WHERE (transaction_id IS NULL)::INT + (transaction_date IS NULL)::INT + (customer_id IS NULL)::INT
      + (product_id IS NULL)::INT + (quantity IS NULL)::INT + (unit_price IS NULL)::INT
      + (store_location IS NULL)::INT + (is_holiday IS NULL)::INT < 3),
tx_parsed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS transaction_date)
  FROM tx_dense),
tx_r1 AS (
  SELECT max(transaction_date) AS latest, quantile_cont(quantity, 0.5) AS med_q,
         quantile_cont(unit_price, 0.5) AS med_p FROM tx_parsed),
tx_filled AS (
  SELECT transaction_id, coalesce(transaction_date, latest) AS transaction_date, customer_id, product_id,
         coalesce(quantity, med_q) AS quantity, coalesce(unit_price, med_p) AS unit_price,
         store_location, is_holiday
  FROM tx_parsed, tx_r1),
tx_r2 AS (
  SELECT quantile_cont(quantity, 0.25) AS qq1, quantile_cont(quantity, 0.75) AS qq3,
         quantile_cont(quantity, 0.05) AS qp05, quantile_cont(quantity, 0.95) AS qp95,
         quantile_cont(unit_price, 0.25) AS pq1, quantile_cont(unit_price, 0.75) AS pq3,
         quantile_cont(unit_price, 0.05) AS pp05, quantile_cont(unit_price, 0.95) AS pp95
  FROM tx_filled),
tx_capped AS (
  SELECT transaction_id, transaction_date, customer_id, product_id,
         CASE WHEN quantity < qq1 - 1.5 * (qq3 - qq1) THEN qp05
              WHEN quantity > qq3 + 1.5 * (qq3 - qq1) THEN qp95 ELSE quantity END AS quantity,
         CASE WHEN unit_price < pq1 - 1.5 * (pq3 - pq1) THEN pp05
              WHEN unit_price > pq3 + 1.5 * (pq3 - pq1) THEN pp95 ELSE unit_price END AS unit_price,
         store_location, is_holiday
  FROM tx_filled, tx_r2),
tx_r3 AS (SELECT min(unit_price) AS pmin, max(unit_price) AS pmax FROM tx_capped),
clean_transactions AS (
  SELECT transaction_id, transaction_date, customer_id, product_id,
         CAST(trunc(abs(quantity)) AS BIGINT) AS quantity, abs(unit_price) AS unit_price,
         regexp_replace(store_location, '^\s+|\s+$', '', 'g') AS store_location,
         upper(substr(regexp_replace(is_holiday, '^\s+|\s+$', '', 'g'), 1, 1))
           || lower(substr(regexp_replace(is_holiday, '^\s+|\s+$', '', 'g'), 2)) AS is_holiday,
         CASE WHEN pmax > pmin THEN (unit_price - pmin) / (pmax - pmin) ELSE 0.0 END AS normalized_unit_price
  FROM tx_capped, tx_r3),
clean_products AS (
  SELECT product_id, regexp_replace(product_name, '^\s+|\s+$', '', 'g') AS product_name, category,
         CASE WHEN regexp_full_match(regexp_replace(cost_price, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(cost_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS cost_price,
         CASE WHEN regexp_full_match(regexp_replace(retail_price, '^\s+|\s+$', '', 'g'),
                                     '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(regexp_replace(retail_price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS retail_price
  FROM (SELECT DISTINCT * FROM products)),
clean_inventory AS (
  SELECT product_id, coalesce(current_stock, 0) AS current_stock, coalesce(reorder_level, 0) AS reorder_level,
         coalesce(safety_stock, 0) AS safety_stock, coalesce(lead_time_days, 0) AS lead_time_days,
         coalesce(avg_daily_sales, 0.0) AS avg_daily_sales, cost_price
  FROM (SELECT DISTINCT * FROM inventory)),
cu_dense AS (
  SELECT * FROM (SELECT DISTINCT * FROM customers)
  WHERE (customer_id IS NULL)::INT + (customer_name IS NULL)::INT + (email IS NULL)::INT + (gender IS NULL)::INT
      + (age IS NULL)::INT + (store_location IS NULL)::INT + (registration_date IS NULL)::INT < 3),
cu_parsed AS (
  SELECT customer_id, regexp_replace(customer_name, '^\s+|\s+$', '', 'g') AS customer_name,
         lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email, coalesce(gender, 'Unknown') AS gender,
         CAST(trunc(coalesce(age, (SELECT quantile_cont(age, 0.5) FROM cu_dense))) AS BIGINT) AS age,
         regexp_replace(store_location, '^\s+|\s+$', '', 'g') AS store_location,
         CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_cast(registration_date AS DATE) END AS registration_date
  FROM cu_dense),
cu_known AS (
  SELECT customer_id AS known_id, max(registration_date) AS known_date
  FROM cu_parsed WHERE registration_date IS NOT NULL GROUP BY 1),
clean_customers AS (
  SELECT p.customer_id, p.customer_name, p.email, p.gender, p.age, p.store_location,
         coalesce(p.registration_date, k.known_date) AS registration_date
  FROM cu_parsed p ASOF LEFT JOIN cu_known k ON p.customer_id >= k.known_id),
sales AS (
  SELECT t.transaction_id, t.transaction_date, t.customer_id, t.product_id, t.quantity, t.unit_price,
         t.store_location, coalesce(t.is_holiday, 'No') AS is_holiday, t.normalized_unit_price,
         p.product_name, p.category, p.cost_price,
         t.quantity * t.unit_price AS sales_amount, t.quantity * p.cost_price AS cogs,
         t.quantity * t.unit_price - t.quantity * p.cost_price AS profit,
         CASE WHEN t.quantity * t.unit_price > 0
              THEN (t.quantity * t.unit_price - t.quantity * p.cost_price) / (t.quantity * t.unit_price) * 100
              ELSE 0.0 END AS profit_margin,
         dayname(t.transaction_date) AS day_of_week, monthname(t.transaction_date) AS month,
         'Q' || quarter(t.transaction_date) AS quarter, CAST(weekofyear(t.transaction_date) AS BIGINT) AS week_number
  FROM clean_transactions t LEFT JOIN clean_products p USING (product_id)),
cf_base AS (
  SELECT c.*, coalesce(a.clv, 0.0) AS customer_lifetime_value, coalesce(a.orders, 0) AS total_orders,
         coalesce(a.revenue, 0.0) AS total_revenue, a.last_purchase_date,
         CASE WHEN coalesce(a.orders, 0) > 0 THEN coalesce(a.revenue, 0.0) / a.orders ELSE 0.0 END
           AS average_order_value
  FROM clean_customers c LEFT JOIN (
    SELECT customer_id, sum(profit) AS clv, count(DISTINCT transaction_id) AS orders,
           sum(sales_amount) AS revenue, max(transaction_date) AS last_purchase_date
    FROM sales GROUP BY customer_id) a USING (customer_id)),
customer_features AS (
  SELECT cf_base.*,
         CASE WHEN customer_lifetime_value > p90 THEN 'VIP' WHEN customer_lifetime_value < p10 THEN 'At-Risk'
              ELSE 'Regular' END AS customer_segment
  FROM cf_base, (SELECT quantile_cont(customer_lifetime_value, 0.1) AS p10,
                        quantile_cont(customer_lifetime_value, 0.9) AS p90 FROM cf_base)),
pm AS (
  SELECT product_id, sum(sales_amount) AS revenue, sum(cogs) AS cogs, count(*) AS freq,
         row_number() OVER (ORDER BY sum(sales_amount) DESC, product_id) AS pos,
         count(*) OVER () AS n_sold
  FROM sales GROUP BY product_id),
period AS (
  SELECT greatest(floor((epoch(max(transaction_date)) - epoch(min(transaction_date))) / 86400), 1) AS days
  FROM sales),
pm_scored AS (
  SELECT pm.*, freq / days * 100 AS product_demand_score,
         revenue / (SELECT sum(revenue) FROM pm) * 100 AS revenue_contribution,
         CASE WHEN pos / n_sold <= 0.2 THEN 'A' WHEN pos / n_sold <= 0.5 THEN 'B' ELSE 'C' END AS abc_classification
  FROM pm, period),
inv_turn AS (
  SELECT i.*, s.product_demand_score, s.revenue_contribution, s.abc_classification,
         CASE WHEN i.current_stock * i.cost_price > 0
              THEN coalesce(s.cogs, 0.0) * (365.0 / period.days) / (i.current_stock * i.cost_price)
              ELSE coalesce(s.cogs, 0.0) * (365.0 / period.days) END AS inventory_turnover
  FROM clean_inventory i LEFT JOIN pm_scored s USING (product_id), period),
inv_flags AS (
  SELECT inv_turn.*,
         CASE WHEN inventory_turnover > p75 THEN 'Yes' ELSE 'No' END AS fast_moving_product,
         CASE WHEN inventory_turnover < p25 THEN 'Yes' ELSE 'No' END AS slow_moving_product
  FROM inv_turn, (SELECT quantile_cont(inventory_turnover, 0.25) AS p25,
                         quantile_cont(inventory_turnover, 0.75) AS p75 FROM inv_turn)),
product_features_wide AS (
  SELECT p.product_id, p.product_name, p.category, p.cost_price, p.retail_price, f.inventory_turnover,
         f.fast_moving_product, f.slow_moving_product, f.product_demand_score, f.revenue_contribution,
         f.abc_classification, f.current_stock AS inv_stock, f.cost_price AS inv_cost
  FROM clean_products p LEFT JOIN inv_flags f USING (product_id)),
product_features AS (
  SELECT product_id, product_name, category, cost_price, retail_price, inventory_turnover, fast_moving_product,
         slow_moving_product, product_demand_score, revenue_contribution, abc_classification
  FROM product_features_wide),
inventory_features AS (
  SELECT *, CASE WHEN avg_daily_sales > 0 THEN current_stock / avg_daily_sales ELSE 999.0 END AS days_to_stockout,
         avg_daily_sales * lead_time_days + safety_stock AS reorder_point,
         CASE WHEN current_stock < 10 THEN 'Critical' WHEN current_stock <= 50 THEN 'Low' ELSE 'Optimal' END
           AS stock_status
  FROM clean_inventory)
