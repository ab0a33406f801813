, g AS (SELECT category, avg(CASE WHEN is_holiday IN ('Yes', 'Y') THEN sales_amount END) AS holiday_avg_line,
               avg(CASE WHEN is_holiday NOT IN ('Yes', 'Y') THEN sales_amount END) AS normal_avg_line,
               count_if(is_holiday IN ('Yes', 'Y')) AS holiday_lines
        FROM sales WHERE category IS NOT NULL GROUP BY 1)
SELECT category, holiday_lines, holiday_avg_line, normal_avg_line,
  CASE WHEN normal_avg_line <> 0 THEN (holiday_avg_line - normal_avg_line) * 100 / normal_avg_line END AS uplift_pct
FROM g
