, g AS (SELECT strftime(transaction_date, '%m') AS month, strftime(transaction_date, '%Y') AS year,
  sum(sales_amount) AS monthly_revenue, count(*) AS transaction_count FROM sales GROUP BY 1, 2),
l AS (SELECT *, lag(monthly_revenue) OVER (PARTITION BY month ORDER BY year) AS previous_year_revenue FROM g)
SELECT month, year, monthly_revenue, transaction_count, previous_year_revenue,
  CASE WHEN previous_year_revenue <> 0 THEN round((monthly_revenue - previous_year_revenue) * 100 / previous_year_revenue, 2)
  END AS yoy_growth_percentage FROM l
