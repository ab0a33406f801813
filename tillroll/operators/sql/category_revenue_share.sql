SELECT category, sum(sales_amount) AS revenue,
  round(sum(sales_amount) * 100 / (SELECT sum(sales_amount) FROM sales), 2) AS revenue_percentage, count(*) AS orders
  FROM sales GROUP BY category
