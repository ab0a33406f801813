SELECT customer_segment, count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS pct
  FROM customer_features GROUP BY 1
