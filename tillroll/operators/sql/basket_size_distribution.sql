, b AS (SELECT transaction_id, count(*) AS basket_lines, sum(sales_amount) AS v FROM sales
        WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT basket_lines, count(*) AS baskets, count(*) * 100.0 / sum(count(*)) OVER () AS pct, avg(v) AS avg_basket_value
FROM b GROUP BY 1
