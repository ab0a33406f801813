SELECT category, count(*) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
  sum(sales_amount) AS total_revenue, sum(profit) AS total_profit, round(avg(profit_margin), 2) AS avg_profit_margin,
  count(DISTINCT product_name) AS product_count, min(sales_amount) AS min_transaction, max(sales_amount) AS max_transaction
  FROM sales GROUP BY category
