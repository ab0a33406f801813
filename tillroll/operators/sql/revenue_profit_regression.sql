, g AS (SELECT product_name, category, sum(sales_amount) AS revenue,
  sum(coalesce(profit, 0.0)) AS total_profit, sum(quantity) AS quantity FROM sales
  WHERE product_name IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
f AS (SELECT regr_slope(total_profit, revenue) AS b, regr_intercept(total_profit, revenue) AS a FROM g)
SELECT product_name, category, revenue, total_profit, quantity, a + b * revenue AS fitted_profit FROM g, f
