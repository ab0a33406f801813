SELECT store_location, sum(sales_amount) AS revenue,
  sum(sales_amount) * 100 / sum(sum(sales_amount)) OVER () AS pct FROM sales WHERE store_location IS NOT NULL GROUP BY 1
