SELECT product_id, revenue AS product_revenue, pos AS position,
  sum(revenue) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(revenue) OVER () * 100
    AS cumulative_revenue_pct FROM pm
