-- extends clean
SELECT fuel, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median_price,
       quantile_cont(price, 0.75) AS q3
FROM clean GROUP BY fuel
