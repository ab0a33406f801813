SELECT i.product_id, p.product_name, i.current_stock, i.reorder_level, i.safety_stock,
  i.avg_daily_sales, i.days_to_stockout, CASE WHEN i.current_stock <= i.reorder_level THEN 'Yes' ELSE 'No' END AS is_critical
  FROM inventory_features i JOIN clean_products p USING (product_id) WHERE i.current_stock <= 1.5 * i.reorder_level
  ORDER BY i.current_stock, i.product_id, p.product_name LIMIT 50
