, r AS (SELECT product_id, category, product_demand_score,
  CASE WHEN retail_price <> 0 THEN (retail_price - cost_price) * 100 / retail_price END AS avg_margin
  FROM product_features WHERE product_demand_score IS NOT NULL AND retail_price IS NOT NULL AND cost_price IS NOT NULL),
m AS (SELECT quantile_cont(product_demand_score, 0.5) AS dm, quantile_cont(avg_margin, 0.5) AS mm FROM r)
SELECT product_id, category, product_demand_score, avg_margin,
  CASE WHEN product_demand_score > dm AND coalesce(avg_margin > mm, false) THEN 'Stars'
       WHEN product_demand_score > dm THEN 'Cash Cows' WHEN coalesce(avg_margin > mm, false) THEN 'Question Marks'
       ELSE 'Dogs' END AS quadrant FROM r, m
