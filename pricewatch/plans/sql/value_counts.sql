-- extends clean
SELECT m AS model, count(*) AS n FROM norm WHERE m IS NOT NULL GROUP BY m
