SELECT abc_classification, count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS pct
  FROM product_features WHERE abc_classification IS NOT NULL GROUP BY 1
