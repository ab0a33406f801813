, t AS (SELECT category, sum(coalesce(profit, 0.0)) AS profit FROM sales WHERE category IS NOT NULL
  GROUP BY 1 ORDER BY profit DESC, category LIMIT 6)
SELECT category, profit, profit * 100 / (SELECT sum(profit) FROM t) AS pct FROM t
