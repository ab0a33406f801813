, d AS (SELECT customer_id, max(total_orders) AS total_orders FROM customer_features GROUP BY 1)
SELECT customer_id, total_orders, rank() OVER (ORDER BY total_orders DESC) AS frequency_rank FROM d
