SELECT stock_status, count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS pct
  FROM inventory_features GROUP BY 1
