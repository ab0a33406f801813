, g AS (SELECT date_trunc('quarter', transaction_date)::DATE AS quarter_start, sum(sales_amount) AS revenue
  FROM sales GROUP BY 1)
SELECT a.quarter_start, a.revenue,
  CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) * 100 / b.revenue END AS growth_pct
FROM g a LEFT JOIN g b ON b.quarter_start = a.quarter_start - INTERVAL 3 MONTH
