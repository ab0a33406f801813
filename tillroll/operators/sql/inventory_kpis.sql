SELECT (SELECT sum(current_stock * cost_price) FROM inventory_features) AS inventory_value,
  (SELECT count(*) FROM clean_products) AS total_skus, (SELECT sum(current_stock) FROM inventory_features) AS total_stock
