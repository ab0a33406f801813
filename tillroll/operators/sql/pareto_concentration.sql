, r AS (SELECT sum(revenue_contribution) OVER (ORDER BY revenue_contribution DESC, product_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM product_features WHERE revenue_contribution IS NOT NULL)
SELECT (SELECT count(*) FROM product_features) AS total_skus, count_if(running <= 80) AS pareto_skus,
  count_if(running <= 80) * 100.0 / (SELECT count(*) FROM product_features) AS pareto_pct FROM r
