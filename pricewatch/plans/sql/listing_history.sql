WITH scrapes AS (SELECT id, scraped_at, min(price) AS price FROM vehicle_listings GROUP BY ALL),
steps AS (
    SELECT *, row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w AS begins
    FROM scrapes WINDOW w AS (PARTITION BY id ORDER BY scraped_at)),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY id ORDER BY scraped_at) AS version FROM steps),
versions AS (
    SELECT id, version, any_value(price) AS price, min(scraped_at) AS valid_from, count(*) AS n_scrapes
    FROM numbered GROUP BY id, version)
SELECT id, version, price, valid_from, lead(valid_from) OVER w AS valid_to, n_scrapes, price - lag(price) OVER w AS change
FROM versions WINDOW w AS (PARTITION BY id ORDER BY version)
