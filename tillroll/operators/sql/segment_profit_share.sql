SELECT customer_segment, sum(customer_lifetime_value) AS profit,
  CASE WHEN sum(sum(customer_lifetime_value)) OVER () <> 0
       THEN sum(customer_lifetime_value) * 100 / sum(sum(customer_lifetime_value)) OVER () END AS pct
  FROM customer_features GROUP BY 1
