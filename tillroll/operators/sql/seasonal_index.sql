, d AS (SELECT category, CAST(transaction_date AS DATE) AS dt, sum(sales_amount) AS rev FROM sales
  WHERE category IS NOT NULL GROUP BY 1, 2),
o AS (SELECT category, avg(rev) AS allv FROM d GROUP BY 1),
m AS (SELECT category, month(dt) AS month_number, avg(rev) AS mv FROM d GROUP BY 1, 2)
SELECT m.category, m.month_number, CASE WHEN o.allv <> 0 THEN m.mv / o.allv END AS seasonal_index FROM m JOIN o USING (category)
