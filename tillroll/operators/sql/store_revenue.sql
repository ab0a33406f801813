SELECT store_location, sum(sales_amount) AS store_revenue, count(DISTINCT customer_id) AS unique_customers,
  avg(sales_amount) AS avg_transaction FROM sales GROUP BY store_location
