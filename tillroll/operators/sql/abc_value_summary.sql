, s AS (SELECT abc_classification, sum(revenue_contribution) AS revenue_pct FROM
  (SELECT DISTINCT abc_classification, product_id, revenue_contribution FROM product_features_wide
   WHERE abc_classification IS NOT NULL) GROUP BY 1),
l AS (SELECT abc_classification, coalesce(sum(CASE WHEN inventory_turnover < 1.5 THEN inv_stock * inv_cost END), 0.0)
        AS low_turnover_value FROM product_features_wide WHERE abc_classification IS NOT NULL GROUP BY 1)
SELECT * FROM s JOIN l USING (abc_classification)
