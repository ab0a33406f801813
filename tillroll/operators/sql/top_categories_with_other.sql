, g AS (SELECT category, sum(sales_amount) AS revenue,
  row_number() OVER (ORDER BY sum(sales_amount) DESC, category) AS r FROM sales WHERE category IS NOT NULL GROUP BY 1),
u AS (SELECT category, revenue FROM g WHERE r <= 8
      UNION ALL SELECT 'Other', coalesce(sum(revenue), 0.0) FROM g WHERE r > 8)
SELECT category, revenue, revenue * 100 / (SELECT sum(revenue) FROM g) AS pct FROM u
