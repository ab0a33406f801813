SELECT category, sum(sales_amount) AS category_revenue,
  count(DISTINCT product_name) AS product_count, avg(sales_amount) AS avg_order_value FROM sales GROUP BY category
  ORDER BY category_revenue DESC, category NULLS LAST LIMIT 10
