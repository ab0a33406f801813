, cats AS (SELECT category FROM clean_products WHERE category IS NOT NULL
           UNION SELECT category FROM sales WHERE category IS NOT NULL),
s AS (SELECT category, sum(sales_amount) AS rev, sum(cogs) AS cogs, count(DISTINCT transaction_id) AS orders
      FROM sales WHERE category IS NOT NULL GROUP BY 1),
r AS (SELECT category, count(*) AS rep FROM (SELECT category, customer_id FROM sales
      WHERE category IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT transaction_id) > 1)
      GROUP BY 1),
i AS (SELECT p.category, sum(f.current_stock * f.cost_price) AS val, count_if(f.current_stock <= f.reorder_level) AS crit,
             count(*) AS n, avg(f.days_to_stockout) AS days
      FROM inventory_features f JOIN clean_products p USING (product_id) WHERE p.category IS NOT NULL GROUP BY 1),
c AS (SELECT count(DISTINCT customer_id) AS custs FROM clean_customers),
j AS (SELECT cats.category, coalesce(s.rev, 0.0) AS rev, coalesce(s.cogs, 0.0) AS cogs, coalesce(s.orders, 0) AS orders,
             coalesce(r.rep, 0) AS rep, c.custs, coalesce(i.val, 0.0) AS val, coalesce(i.crit, 0) AS crit,
             coalesce(i.n, 0) AS n, i.days
      FROM cats LEFT JOIN s USING (category) LEFT JOIN r USING (category) LEFT JOIN i USING (category), c)
SELECT category, rev AS total_revenue, cogs AS total_cogs, rev - cogs AS total_profit,
  CASE WHEN rev <> 0 THEN (rev - cogs) / rev ELSE 0.0 END AS profit_margin_ratio, orders AS total_orders,
  CASE WHEN orders <> 0 THEN rev / orders ELSE 0.0 END AS average_order_value, custs AS total_customers,
  rep AS repeat_customers, CASE WHEN custs <> 0 THEN rep / custs ELSE 0.0 END AS repeat_customer_ratio,
  CASE WHEN custs <> 0 THEN (rev - cogs) / custs ELSE 0.0 END AS average_clv, val AS inventory_stock_value,
  crit AS critical_skus, CASE WHEN n <> 0 THEN crit / n ELSE 0.0 END AS stockout_risk_ratio,
  days AS avg_days_to_stockout, CASE WHEN val <> 0 THEN cogs / val ELSE 0.0 END AS inventory_turnover_ratio
FROM j
