SELECT count(sales_amount) AS count, avg(sales_amount) AS mean, stddev_samp(sales_amount) AS std,
  min(sales_amount) AS min, quantile_cont(sales_amount, 0.25) AS p25, quantile_cont(sales_amount, 0.5) AS p50,
  quantile_cont(sales_amount, 0.75) AS p75, max(sales_amount) AS max FROM sales
