SELECT 'transactions.customer_id -> customers' AS constraint_name,
  count(*) AS orphans FROM clean_transactions t WHERE t.customer_id IS NOT NULL
  AND t.customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'transactions.product_id -> products', count(*) FROM clean_transactions t WHERE t.product_id IS NOT NULL
  AND t.product_id NOT IN (SELECT product_id FROM clean_products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'inventory.product_id -> products', count(*) FROM clean_inventory i WHERE i.product_id IS NOT NULL
  AND i.product_id NOT IN (SELECT product_id FROM clean_products WHERE product_id IS NOT NULL)
