WITH long AS (
  SELECT 'price' AS column_name, CAST(price AS DOUBLE) AS v FROM vehicle_listings
  UNION ALL SELECT 'year', year FROM vehicle_listings
  UNION ALL SELECT 'odometer', odometer FROM vehicle_listings
), ok AS (SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v))
SELECT column_name, count(*) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM ok GROUP BY column_name
