, as_of_day AS (SELECT CAST(max(transaction_date) AS DATE) AS d FROM sales)
SELECT customer_id, max(as_of_day.d - CAST(last_purchase_date AS DATE)) AS days_since_purchase FROM customer_features, as_of_day
WHERE last_purchase_date IS NOT NULL GROUP BY 1 HAVING max(as_of_day.d - CAST(last_purchase_date AS DATE)) > 120
