-- extends clean
SELECT n.id, n.scraped_at, coalesce(f.m, 'other') AS model FROM norm n LEFT JOIN freq f ON n.m = f.m
