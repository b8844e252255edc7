-- extends clean
SELECT split, count(*) AS n, avg(abs(price - (37000 - 600 * car_age))) AS mae FROM split GROUP BY split
