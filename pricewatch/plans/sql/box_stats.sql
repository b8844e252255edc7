-- extends clean
, long AS (
  SELECT 'paint_color' AS group_column, paint_color AS group_value, price FROM clean
  UNION ALL SELECT 'manufacturer', manufacturer, price FROM clean
  UNION ALL SELECT 'fuel', fuel, price FROM clean
  UNION ALL SELECT 'transmission', transmission, price FROM clean
  UNION ALL SELECT 'type', type, price FROM clean
), q AS (
  SELECT group_column, group_value, count(*) AS n, quantile_cont(price, 0.25) AS q1,
         quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
  FROM long GROUP BY ALL
)
SELECT q.group_column, q.group_value, q.n, q.q1, q.median, q.q3,
       CAST(min(CASE WHEN l.price >= q.q1 - 1.5 * (q.q3 - q.q1) THEN l.price END) AS DOUBLE) AS lower_whisker,
       CAST(max(CASE WHEN l.price <= q.q3 + 1.5 * (q.q3 - q.q1) THEN l.price END) AS DOUBLE) AS upper_whisker
FROM q JOIN long l USING (group_column, group_value)
GROUP BY ALL
