, m AS (SELECT avg(sales_amount) AS mu FROM sales),
c AS (SELECT avg(power(sales_amount - mu, 2)) AS m2, avg(power(sales_amount - mu, 3)) AS m3,
             avg(power(sales_amount - mu, 4)) AS m4 FROM sales, m)
SELECT CASE WHEN m2 > 0 THEN m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / power(m2, 2) - 3 END AS kurtosis FROM c
