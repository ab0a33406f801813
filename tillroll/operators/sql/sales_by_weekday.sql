SELECT dayname(transaction_date) AS day_of_week, count(*) AS transaction_count,
  sum(sales_amount) AS daily_revenue, avg(sales_amount) AS avg_transaction_value, max(sales_amount) AS max_transaction
  FROM sales GROUP BY 1
