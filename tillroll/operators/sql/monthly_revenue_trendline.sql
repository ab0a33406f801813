, g AS (SELECT date_trunc('month', transaction_date)::DATE AS month_start,
  sum(sales_amount) AS revenue FROM sales GROUP BY 1),
x AS (SELECT *, row_number() OVER (ORDER BY month_start) - 1 AS xi FROM g),
f AS (SELECT regr_slope(revenue, xi) AS slope, regr_intercept(revenue, xi) AS intercept FROM x)
SELECT month_start, revenue, slope, intercept, intercept + slope * xi AS trend FROM x, f
