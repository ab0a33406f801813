SELECT coalesce((SELECT gender FROM customers WHERE gender IS NOT NULL GROUP BY gender
  ORDER BY count(*) DESC, gender LIMIT 1), 'Unknown') AS mode
