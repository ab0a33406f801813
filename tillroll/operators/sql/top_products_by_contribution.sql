SELECT * FROM product_features
  ORDER BY revenue_contribution DESC NULLS LAST, product_id NULLS LAST, inventory_turnover DESC NULLS LAST LIMIT 10
