-- extends clean
, long AS (
  SELECT 'manufacturer' AS source_column, manufacturer AS level FROM clean
  UNION SELECT 'model', model FROM clean UNION SELECT 'fuel', fuel FROM clean
  UNION SELECT 'title_status', title_status FROM clean UNION SELECT 'transmission', transmission FROM clean
  UNION SELECT 'drive', drive FROM clean UNION SELECT 'type', type FROM clean
  UNION SELECT 'paint_color', paint_color FROM clean UNION SELECT 'state', state FROM clean
)
SELECT source_column, level,
       CAST(row_number() OVER (PARTITION BY source_column ORDER BY level COLLATE "C") AS INTEGER) AS level_rank,
       row_number() OVER (PARTITION BY source_column ORDER BY level COLLATE "C") > 1 AS kept
FROM long
