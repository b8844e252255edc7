-- extends clean
, subjects AS (
  SELECT 'model_raw' AS subject, model AS value FROM vehicle_listings
  UNION ALL SELECT 'model_collapsed', coalesce(f.m, 'other') FROM norm n LEFT JOIN freq f ON n.m = f.m
  UNION ALL SELECT 'state', state FROM vehicle_listings
    WHERE price > 500 AND price < 100000 AND NOT isnan(odometer) AND odometer > 0 AND odometer < 300000
      AND NOT isnan(year) AND year >= 1990 AND year <= 2024
), counts AS (
  SELECT subject, value, count(*) AS n FROM subjects WHERE value IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT subject, CAST(row_number() OVER (PARTITION BY subject ORDER BY n DESC, value COLLATE "C") AS INTEGER) AS rank,
         value, n FROM counts
)
SELECT * FROM ranked WHERE rank <= 20
