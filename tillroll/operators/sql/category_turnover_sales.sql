, g AS (
  SELECT p.category, sum(i.current_stock * p.cost_price) AS avg_inventory_value, sum(s.sales_amount) AS annual_sales
  FROM clean_inventory i JOIN clean_products p USING (product_id)
  LEFT JOIN sales s ON s.product_id = i.product_id GROUP BY p.category),
r AS (SELECT *, CASE WHEN avg_inventory_value <> 0 THEN round(annual_sales / avg_inventory_value, 2) END
        AS inventory_turnover_ratio FROM g)
SELECT category, avg_inventory_value, annual_sales, inventory_turnover_ratio,
  CASE WHEN inventory_turnover_ratio > 4 THEN 'Fast Moving' WHEN inventory_turnover_ratio > 2 THEN 'Normal'
       ELSE 'Slow Moving' END AS movement_status FROM r
