WITH norm AS (
  SELECT *, regexp_replace(lower(model),
    '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
    '', 'g') AS m
  FROM vehicle_listings
),
freq AS (SELECT m FROM norm WHERE m IS NOT NULL GROUP BY m HAVING count(*) >= 200),
carried AS (
  SELECT n.id, n.price, n.VIN AS raw_vin, n.scraped_at,
         coalesce(n.manufacturer, 'unknown') AS manufacturer,
         coalesce(f.m, 'other') AS model,
         coalesce(n.fuel, 'unknown') AS fuel,
         coalesce(n.title_status, 'unknown') AS title_status,
         coalesce(n.transmission, 'unknown') AS transmission,
         coalesce(n.drive, 'unknown') AS drive,
         coalesce(n.type, 'unknown') AS type,
         coalesce(n.paint_color, 'unknown') AS paint_color,
         coalesce(n.state, 'unknown') AS state,
         n.odometer,
         2024 - n.year AS car_age
  FROM norm n LEFT JOIN freq f ON n.m = f.m
  WHERE n.price > 500 AND n.price < 100000
    AND NOT isnan(n.odometer) AND n.odometer > 0 AND n.odometer < 300000
    AND NOT isnan(n.year) AND n.year >= 1990 AND n.year <= 2024
),
clean AS (SELECT * EXCLUDE (raw_vin, scraped_at) FROM carried),
split AS (
  SELECT *, CASE WHEN CAST('0x' || substr(md5(concat('split:42:', CAST(id AS VARCHAR))), 1, 8) AS BIGINT) % 10000 < 2000
                 THEN 'test' ELSE 'train' END AS split
  FROM clean
)
