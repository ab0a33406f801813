SELECT p.product_name, p.category, i.current_stock, i.reorder_level,
  CASE WHEN i.current_stock < i.reorder_level THEN 'URGENT' WHEN i.current_stock < 1.5 * i.reorder_level THEN 'WARNING'
       ELSE 'OK' END AS stock_status,
  CASE WHEN i.current_stock = 0 THEN 0.0 WHEN i.avg_daily_sales = 0 THEN NULL ELSE i.current_stock / i.avg_daily_sales END
    AS days_to_stockout
  FROM clean_inventory i JOIN clean_products p USING (product_id) WHERE i.current_stock <= 2 * i.reorder_level
