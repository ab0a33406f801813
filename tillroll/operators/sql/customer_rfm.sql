, g AS (
  SELECT s.customer_id, c.customer_name, max(s.transaction_date) AS last_purchase_date,
         count(DISTINCT CAST(s.transaction_date AS DATE)) AS purchase_frequency,
         sum(s.sales_amount) AS customer_lifetime_value
  FROM sales s JOIN clean_customers c USING (customer_id) GROUP BY s.customer_id, c.customer_name)
SELECT customer_id, customer_name, last_purchase_date, purchase_frequency, customer_lifetime_value,
  CASE ntile(4) OVER (ORDER BY customer_lifetime_value, customer_id, customer_name) WHEN 4 THEN 'VIP' WHEN 1 THEN 'At-Risk'
       ELSE 'Regular' END AS customer_segment
FROM g
