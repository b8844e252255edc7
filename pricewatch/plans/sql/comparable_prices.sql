-- extends clean
, dated AS (SELECT *, CAST(floor(epoch(scraped_at) / 86400) AS INTEGER) AS day FROM carried)
, daily AS (SELECT manufacturer, model, day, count(*) AS n, sum(price) AS total FROM dated GROUP BY ALL)
, earlier AS (
  SELECT d.manufacturer, d.model, d.day, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS n, sum(b.total) AS total
  FROM daily d LEFT JOIN daily b
    ON b.manufacturer = d.manufacturer AND b.model = d.model AND b.day BETWEEN d.day - 30 AND d.day - 1
  GROUP BY ALL
)
SELECT id, scraped_at, manufacturer, model, e.n AS n_comparable, e.total / nullif(e.n, 0) AS mean_price
FROM dated JOIN earlier e USING (manufacturer, model, day)
