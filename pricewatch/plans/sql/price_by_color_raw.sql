WITH f AS (SELECT paint_color, price FROM vehicle_listings
           WHERE price > 500 AND price < 100000 AND paint_color IS NOT NULL),
q AS (SELECT paint_color, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
             quantile_cont(price, 0.75) AS q3 FROM f GROUP BY paint_color)
SELECT q.paint_color, q.n, q.q1, q.median, q.q3,
       CAST(min(CASE WHEN f.price >= q.q1 - 1.5 * (q.q3 - q.q1) THEN f.price END) AS DOUBLE) AS lower_whisker,
       CAST(max(CASE WHEN f.price <= q.q3 + 1.5 * (q.q3 - q.q1) THEN f.price END) AS DOUBLE) AS upper_whisker
FROM q JOIN f USING (paint_color) GROUP BY ALL
