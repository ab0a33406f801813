, s AS (SELECT coalesce(sum(sales_amount), 0.0) AS rev, coalesce(sum(cogs), 0.0) AS cogs,
  count(DISTINCT transaction_id) AS orders FROM sales),
r AS (SELECT count(*) AS rep FROM (SELECT customer_id FROM sales WHERE customer_id IS NOT NULL GROUP BY 1
      HAVING count(DISTINCT transaction_id) > 1)),
c AS (SELECT count(DISTINCT customer_id) AS custs FROM clean_customers),
i AS (SELECT coalesce(sum(current_stock * cost_price), 0.0) AS val, count_if(current_stock <= reorder_level) AS crit,
      count(*) AS n, avg(days_to_stockout) AS days FROM inventory_features)
SELECT rev AS total_revenue, cogs AS total_cogs, rev - cogs AS total_profit,
  CASE WHEN rev <> 0 THEN (rev - cogs) / rev ELSE 0.0 END AS profit_margin_ratio, orders AS total_orders,
  CASE WHEN orders <> 0 THEN rev / orders ELSE 0.0 END AS average_order_value, custs AS total_customers,
  rep AS repeat_customers, CASE WHEN custs <> 0 THEN rep / custs ELSE 0.0 END AS repeat_customer_ratio,
  CASE WHEN custs <> 0 THEN (rev - cogs) / custs ELSE 0.0 END AS average_clv, val AS inventory_stock_value,
  crit AS critical_skus, CASE WHEN n <> 0 THEN crit / n ELSE 0.0 END AS stockout_risk_ratio,
  days AS avg_days_to_stockout, CASE WHEN val <> 0 THEN cogs / val ELSE 0.0 END AS inventory_turnover_ratio
FROM s, r, c, i
