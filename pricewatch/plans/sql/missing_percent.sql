WITH long AS (
  SELECT c.column_name, c.missing FROM vehicle_listings
  CROSS JOIN LATERAL (VALUES
    ('price', price IS NULL), ('year', year IS NULL OR isnan(year)), ('manufacturer', manufacturer IS NULL),
    ('model', model IS NULL), ('condition', condition IS NULL), ('cylinders', cylinders IS NULL),
    ('fuel', fuel IS NULL), ('odometer', odometer IS NULL OR isnan(odometer)),
    ('title_status', title_status IS NULL), ('transmission', transmission IS NULL),
    ('drive', drive IS NULL), ('size', size IS NULL), ('type', type IS NULL),
    ('paint_color', paint_color IS NULL), ('state', state IS NULL),
    ('posting_date', posting_date IS NULL), ('scraped_at', scraped_at IS NULL)) AS c(column_name, missing)
), pct AS (
  SELECT column_name, 100.0 * avg(CASE WHEN missing THEN 1.0 ELSE 0.0 END) AS missing_percent
  FROM long GROUP BY column_name
)
SELECT CAST(row_number() OVER (ORDER BY missing_percent DESC, column_name COLLATE "C") AS INTEGER) AS rank,
       column_name, missing_percent
FROM pct
