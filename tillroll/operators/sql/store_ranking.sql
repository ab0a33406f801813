SELECT store_location, sum(sales_amount) AS total_revenue, count(*) AS total_transactions,
  count(DISTINCT customer_id) AS unique_customers, avg(profit_margin) AS avg_profit_margin,
  rank() OVER (ORDER BY sum(sales_amount) DESC) AS revenue_rank FROM sales GROUP BY store_location
