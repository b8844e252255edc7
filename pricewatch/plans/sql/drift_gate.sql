-- extends drift
, new_counts AS (SELECT source_column, level, count(*) AS c FROM new_long GROUP BY ALL),
new_n AS (SELECT count(*) AS n FROM listing_batches),
ind AS (
  SELECT m.feature, (SELECT n FROM ref_n) AS n_ref, (SELECT n FROM new_n) AS n_new,
         abs(coalesce(r.c, 0) / (SELECT n FROM ref_n) - coalesce(w.c, 0) / (SELECT n FROM new_n)) AS d
  FROM manifest m
  LEFT JOIN ref_counts r ON r.source_column = m.source_column AND r.level = m.level
  LEFT JOIN new_counts w ON w.source_column = m.source_column AND w.level = m.level
  WHERE m.level IS NOT NULL
),
new_vals AS (
  SELECT 'odometer' AS feature, odometer AS v FROM listing_batches WHERE odometer IS NOT NULL AND NOT isnan(odometer)
  UNION ALL SELECT 'car_age', car_age FROM listing_batches WHERE car_age IS NOT NULL AND NOT isnan(car_age)
),
pts AS (SELECT DISTINCT feature, v FROM ref_vals UNION SELECT DISTINCT feature, v FROM new_vals),
sizes AS (SELECT f.feature, (SELECT count(*) FROM ref_vals r WHERE r.feature = f.feature) AS n_ref,
                 (SELECT count(*) FROM new_vals n WHERE n.feature = f.feature) AS n_new
          FROM (VALUES ('odometer'), ('car_age')) f(feature)),
cdf AS (
  SELECT p.feature,
         (SELECT count(*) FROM ref_vals r WHERE r.feature = p.feature AND r.v <= p.v) AS cr,
         (SELECT count(*) FROM new_vals n WHERE n.feature = p.feature AND n.v <= p.v) AS cn
  FROM pts p
),
num AS (
  SELECT s.feature, s.n_ref, s.n_new, max(abs(c.cr / s.n_ref - c.cn / s.n_new)) AS d
  FROM sizes s LEFT JOIN cdf c USING (feature) GROUP BY s.feature, s.n_ref, s.n_new
),
tested AS (SELECT * FROM num UNION ALL SELECT * FROM ind),
withx AS (SELECT *, d * sqrt(CAST(n_ref AS DOUBLE) * n_new / (n_ref + n_new)) AS x FROM tested),
pv AS (
  SELECT *, CASE WHEN d IS NULL OR n_ref = 0 OR n_new = 0 THEN NULL WHEN x < 0.2 THEN 1.0
            ELSE least(greatest(2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1.0 ELSE -1.0 END * exp(-2.0 * k * k * x * x))
                                     FROM range(1, 101) t(k)), 0.0), 1.0) END AS p_value
  FROM withx
)
SELECT count(*) AS n_features, count(*) FILTER (WHERE p_value < 0.05) AS n_drifted,
       count(*) FILTER (WHERE p_value < 0.05) >= 2 AS retrain
FROM pv
