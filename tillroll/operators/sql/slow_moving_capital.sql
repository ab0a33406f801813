SELECT count(*) AS slow_skus, coalesce(sum(inv_stock * inv_cost), 0.0) AS capital
  FROM product_features_wide WHERE slow_moving_product = 'Yes'
