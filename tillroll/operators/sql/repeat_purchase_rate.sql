SELECT count_if(total_orders >= 1) AS buyers, count_if(total_orders > 1) AS repeat_buyers,
  CASE WHEN count_if(total_orders >= 1) = 0 THEN 0.0 ELSE count_if(total_orders > 1) * 100.0 / count_if(total_orders >= 1) END
    AS repeat_purchase_rate FROM customer_features
