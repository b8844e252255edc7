-- extends clean
, long AS (
  SELECT 1 AS o, 'manufacturer' AS source_column, manufacturer AS level FROM clean
  UNION SELECT 2, 'model', model FROM clean UNION SELECT 3, 'fuel', fuel FROM clean
  UNION SELECT 4, 'title_status', title_status FROM clean UNION SELECT 5, 'transmission', transmission FROM clean
  UNION SELECT 6, 'drive', drive FROM clean UNION SELECT 7, 'type', type FROM clean
  UNION SELECT 8, 'paint_color', paint_color FROM clean UNION SELECT 9, 'state', state FROM clean
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_column ORDER BY level COLLATE "C") AS r FROM long
), kept AS (SELECT * FROM ranked WHERE r > 1)
SELECT 1 AS position, 'odometer' AS feature, 'odometer' AS source_column, CAST(NULL AS VARCHAR) AS level
UNION ALL SELECT 2, 'car_age', 'car_age', NULL
UNION ALL
SELECT CAST(2 + row_number() OVER (ORDER BY o, level COLLATE "C") AS INTEGER), source_column || '_' || level,
       source_column, level
FROM kept
