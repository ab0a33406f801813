SELECT product_name, sum(sales_amount) AS total_revenue, count(*) AS transaction_count,
  avg(profit_margin) AS avg_profit_margin FROM sales GROUP BY product_name
  ORDER BY total_revenue DESC, product_name NULLS LAST LIMIT 10
