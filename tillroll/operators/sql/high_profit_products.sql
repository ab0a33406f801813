SELECT product_name, category, sum(sales_amount) AS total_revenue, sum(profit) AS total_profit,
  avg(profit_margin) AS avg_profit_margin, sum(quantity) AS units_sold FROM sales GROUP BY product_name, category
  HAVING avg(profit_margin) > (SELECT avg(profit_margin) FROM sales)
  ORDER BY total_profit DESC NULLS LAST, product_name NULLS LAST, category NULLS LAST LIMIT 10
