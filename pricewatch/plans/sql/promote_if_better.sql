-- extends clean
, e AS (
  SELECT count(*) AS n, avg(abs(price - (37000 - 600 * car_age))) AS production_mae,
         avg(abs(price - (44600 - 600 * car_age - floor(odometer / 20)))) AS candidate_mae
  FROM split WHERE split = 'test'
)
SELECT n, production_mae, candidate_mae, coalesce(candidate_mae < production_mae, false) AS promote FROM e
