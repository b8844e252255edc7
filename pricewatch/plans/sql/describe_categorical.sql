WITH long AS (
  SELECT c.column_name, c.value FROM vehicle_listings
  CROSS JOIN LATERAL (VALUES ('manufacturer', manufacturer), ('model', model), ('condition', condition),
    ('cylinders', cylinders), ('fuel', fuel), ('title_status', title_status),
    ('transmission', transmission), ('drive', drive), ('size', size), ('type', type),
    ('paint_color', paint_color), ('state', state), ('posting_date', posting_date)) AS c(column_name, value)
), counts AS (
  SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "C" ASC) AS r FROM counts
)
SELECT column_name, CAST(sum(n) AS BIGINT) AS count, count(*) AS distinct,
       max(CASE WHEN r = 1 THEN value END) AS top, max(CASE WHEN r = 1 THEN n END) AS freq
FROM ranked GROUP BY column_name
