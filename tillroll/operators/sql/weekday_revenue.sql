, days AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
  (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) t(day_number, day_of_week))
SELECT d.day_number, d.day_of_week, g.revenue FROM days d LEFT JOIN
  (SELECT isodow(transaction_date) AS day_number, sum(sales_amount) AS revenue FROM sales GROUP BY 1) g USING (day_number)
