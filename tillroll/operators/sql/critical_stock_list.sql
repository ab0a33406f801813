SELECT i.product_id, p.product_name, i.current_stock, i.reorder_level,
  CASE WHEN i.avg_daily_sales > 0 THEN i.current_stock / i.avg_daily_sales END AS days_to_stockout
  FROM inventory_features i JOIN clean_products p USING (product_id) WHERE i.current_stock <= i.reorder_level
  ORDER BY i.current_stock, i.product_id, p.product_name LIMIT 5
