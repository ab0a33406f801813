SELECT i.product_id, p.product_name, i.current_stock, i.avg_daily_sales, i.days_to_stockout
  FROM inventory_features i JOIN clean_products p USING (product_id) WHERE i.days_to_stockout < 7
