, s AS (SELECT category, sum(sales_amount) AS category_revenue, sum(cogs) AS category_cogs
  FROM sales WHERE category IS NOT NULL GROUP BY 1),
k AS (SELECT p.category, sum(i.current_stock * p.cost_price) AS stock_value FROM clean_inventory i
      JOIN clean_products p USING (product_id) WHERE p.category IS NOT NULL GROUP BY 1),
j AS (SELECT s.*, k.stock_value, CASE WHEN k.stock_value <> 0 THEN s.category_cogs / k.stock_value END AS turnover_ratio
      FROM s JOIN k USING (category))
SELECT *, CASE WHEN turnover_ratio IS NULL THEN NULL WHEN turnover_ratio > 4 THEN 'Fast'
               WHEN turnover_ratio > 2 THEN 'Normal' ELSE 'Slow' END AS band FROM j
