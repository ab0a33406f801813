, qs AS (
  SELECT 'quantity' AS column_name, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3,
         quantile_cont(quantity, 0.05) AS p05, quantile_cont(quantity, 0.95) AS p95 FROM pos_transactions
  UNION ALL
  SELECT 'unit_price', quantile_cont(unit_price, 0.25), quantile_cont(unit_price, 0.75),
         quantile_cont(unit_price, 0.05), quantile_cont(unit_price, 0.95) FROM pos_transactions),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM qs)
SELECT column_name, q1, q3, lower, upper, p05, p95,
  CASE column_name WHEN 'quantity' THEN (SELECT count_if(quantity < lower OR quantity > upper) FROM pos_transactions)
                   ELSE (SELECT count_if(unit_price < lower OR unit_price > upper) FROM pos_transactions) END AS outliers
FROM f
