SELECT category, sum(sales_amount) AS revenue FROM sales WHERE category IS NOT NULL GROUP BY 1
  ORDER BY revenue, category LIMIT 8
