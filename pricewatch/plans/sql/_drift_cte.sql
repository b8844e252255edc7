, train AS (SELECT * FROM split WHERE split = 'train'),
long_clean AS (
  SELECT 1 AS o, 'manufacturer' AS source_column, manufacturer AS level FROM clean
  UNION SELECT 2, 'model', model FROM clean UNION SELECT 3, 'fuel', fuel FROM clean
  UNION SELECT 4, 'title_status', title_status FROM clean UNION SELECT 5, 'transmission', transmission FROM clean
  UNION SELECT 6, 'drive', drive FROM clean UNION SELECT 7, 'type', type FROM clean
  UNION SELECT 8, 'paint_color', paint_color FROM clean UNION SELECT 9, 'state', state FROM clean
),
ranked_levels AS (
  SELECT *, row_number() OVER (PARTITION BY source_column ORDER BY level COLLATE "C") AS r FROM long_clean
),
manifest AS (
  SELECT 1 AS position, 'odometer' AS feature, 'odometer' AS source_column, CAST(NULL AS VARCHAR) AS level
  UNION ALL SELECT 2, 'car_age', 'car_age', NULL
  UNION ALL
  SELECT CAST(2 + row_number() OVER (ORDER BY o, level COLLATE "C") AS INTEGER), source_column || '_' || level,
         source_column, level
  FROM ranked_levels WHERE r > 1
),
ref_long AS (
  SELECT c.source_column, c.level FROM train
  CROSS JOIN LATERAL (VALUES ('manufacturer', manufacturer), ('model', model), ('fuel', fuel),
    ('title_status', title_status), ('transmission', transmission), ('drive', drive), ('type', type),
    ('paint_color', paint_color), ('state', state)) AS c(source_column, level)
),
new_long AS (
  SELECT b.batch_id, c.source_column, c.level FROM listing_batches b
  CROSS JOIN LATERAL (VALUES ('manufacturer', manufacturer), ('model', model), ('fuel', fuel),
    ('title_status', title_status), ('transmission', transmission), ('drive', drive), ('type', type),
    ('paint_color', paint_color), ('state', state)) AS c(source_column, level)
),
ref_counts AS (SELECT source_column, level, count(*) AS c FROM ref_long GROUP BY ALL),
ref_n AS (SELECT count(*) AS n FROM train),
ref_vals AS (
  SELECT 'odometer' AS feature, odometer AS v FROM train WHERE odometer IS NOT NULL AND NOT isnan(odometer)
  UNION ALL SELECT 'car_age', car_age FROM train WHERE car_age IS NOT NULL AND NOT isnan(car_age)
)
