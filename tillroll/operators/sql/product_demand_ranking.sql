SELECT rank() OVER (ORDER BY count(*) DESC) AS demand_rank, product_name, category,
  count(*) AS purchase_frequency, sum(sales_amount) AS total_revenue,
  round(count(*) * 100.0 / (SELECT count(*) FROM sales), 2) AS demand_percentage
  FROM sales GROUP BY product_name, category
