-- extends clean
, b AS (SELECT CAST(min(price) AS DOUBLE) AS lo, CAST(max(price) AS DOUBLE) AS hi FROM clean),
bins AS (SELECT CAST(k AS INTEGER) AS bin, lo + (k - 1) * (hi - lo) / 50 AS lower, lo + k * (hi - lo) / 50 AS upper, hi
         FROM b, range(1, 51) t(k))
SELECT bin, lower, upper,
       (SELECT count(*) FROM clean WHERE (price >= lower AND price < upper)
                                      OR (bin = 50 AND price = hi)
                                      OR (lower = upper AND bin = 1)) AS n
FROM bins
