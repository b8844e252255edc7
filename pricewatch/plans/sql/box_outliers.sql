-- extends clean
, long AS (
  SELECT 'paint_color' AS group_column, paint_color AS group_value, id, price FROM clean
  UNION ALL SELECT 'manufacturer', manufacturer, id, price FROM clean
  UNION ALL SELECT 'fuel', fuel, id, price FROM clean
  UNION ALL SELECT 'transmission', transmission, id, price FROM clean
  UNION ALL SELECT 'type', type, id, price FROM clean
), q AS (
  SELECT group_column, group_value, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
  FROM long GROUP BY ALL
)
SELECT l.group_column, l.group_value, l.id, l.price
FROM long l JOIN q USING (group_column, group_value)
WHERE l.price < q.q1 - 1.5 * (q.q3 - q.q1) OR l.price > q.q3 + 1.5 * (q.q3 - q.q1)
