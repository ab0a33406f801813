SELECT sum(sales_amount) AS total_revenue, sum(cogs) AS total_cogs, sum(profit) AS total_profit,
  avg(profit_margin) AS avg_margin_pct, count(*) AS order_count, sum(sales_amount) / count(*) AS aov,
  (SELECT count(DISTINCT customer_id) FROM customer_features) AS customers FROM sales
