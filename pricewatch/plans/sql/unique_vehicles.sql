-- extends clean
, numbered AS (
  SELECT *, nullif(upper(regexp_replace(raw_vin, '^\s+|\s+$', '', 'g')), '') AS number FROM carried
)
SELECT id, number AS "VIN", scraped_at, count(*) OVER vehicle AS n_listings, price, manufacturer, model, fuel, title_status,
       transmission, drive, type, paint_color, state, odometer, car_age
FROM numbered
WINDOW vehicle AS (PARTITION BY number, CASE WHEN number IS NULL THEN id END)
QUALIFY row_number() OVER (
  PARTITION BY number, CASE WHEN number IS NULL THEN id END
  ORDER BY scraped_at DESC, id DESC, price, manufacturer, model, fuel, title_status, transmission, drive, type,
           paint_color, state, odometer, car_age) = 1
