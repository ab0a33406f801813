SELECT customer_id, max(customer_lifetime_value) AS customer_lifetime_value FROM customer_features
  WHERE customer_lifetime_value > (SELECT quantile_cont(customer_lifetime_value, 0.8) FROM customer_features) GROUP BY 1
