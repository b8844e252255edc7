-- extends clean
SELECT split, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM split GROUP BY split
