-- extends clean
, c AS (SELECT CAST(price AS DOUBLE) AS price, car_age, odometer FROM clean),
pairs AS (
  SELECT 'price' AS col_a, 'price' AS col_b, CASE WHEN var_pop(price) > 0 THEN 1.0 END AS corr FROM c
  UNION ALL SELECT 'car_age', 'car_age', CASE WHEN var_pop(car_age) > 0 THEN 1.0 END FROM c
  UNION ALL SELECT 'odometer', 'odometer', CASE WHEN var_pop(odometer) > 0 THEN 1.0 END FROM c
  UNION ALL SELECT 'price', 'car_age', corr(price, car_age) FROM c
  UNION ALL SELECT 'price', 'odometer', corr(price, odometer) FROM c
  UNION ALL SELECT 'car_age', 'odometer', corr(car_age, odometer) FROM c
)
SELECT col_a, col_b, corr FROM pairs
UNION ALL SELECT col_b, col_a, corr FROM pairs WHERE col_a <> col_b
