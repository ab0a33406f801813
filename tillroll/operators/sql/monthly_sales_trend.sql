SELECT strftime(transaction_date, '%Y-%m') AS month, sum(sales_amount) AS monthly_revenue,
  count(*) AS transaction_count, avg(sales_amount) AS avg_transaction_value FROM sales GROUP BY 1
  ORDER BY month DESC LIMIT 12
