SELECT category, avg(inventory_turnover) AS avg_turnover FROM product_features
  WHERE category IS NOT NULL GROUP BY 1 HAVING avg(inventory_turnover) IS NOT NULL ORDER BY avg_turnover DESC, category LIMIT 8
