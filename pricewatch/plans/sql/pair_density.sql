-- extends clean
SELECT 'odometer' AS x_column, CAST(floor(odometer / 10000) AS BIGINT) AS x_bin,
       CAST(floor(price / 1000) AS BIGINT) AS y_bin, count(*) AS n
FROM vehicle_listings
WHERE price > 500 AND price < 100000 AND NOT isnan(odometer) AND odometer > 0 AND odometer < 300000
GROUP BY ALL
UNION ALL
SELECT 'car_age', CAST(floor(car_age / 1) AS BIGINT), CAST(floor(price / 1000) AS BIGINT), count(*)
FROM clean GROUP BY ALL
