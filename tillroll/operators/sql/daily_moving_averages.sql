, d AS (SELECT CAST(transaction_date AS DATE) AS sale_date, sum(sales_amount) AS revenue
  FROM sales GROUP BY 1)
SELECT sale_date, revenue,
  CASE WHEN count(*) OVER w7 = 7 THEN avg(revenue) OVER w7 END AS ma_7,
  CASE WHEN count(*) OVER w30 = 30 THEN avg(revenue) OVER w30 END AS ma_30
FROM d WINDOW w7 AS (ORDER BY sale_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
              w30 AS (ORDER BY sale_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
