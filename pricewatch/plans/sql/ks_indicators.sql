-- extends drift
, new_counts AS (SELECT source_column, level, count(*) AS c FROM new_long GROUP BY ALL),
new_n AS (SELECT count(*) AS n FROM listing_batches)
SELECT m.feature, m.source_column, m.level, (SELECT n FROM ref_n) AS n_ref, (SELECT n FROM new_n) AS n_new,
       coalesce(r.c, 0) / (SELECT n FROM ref_n) AS share_ref, coalesce(w.c, 0) / (SELECT n FROM new_n) AS share_new,
       abs(coalesce(r.c, 0) / (SELECT n FROM ref_n) - coalesce(w.c, 0) / (SELECT n FROM new_n)) AS d
FROM manifest m
LEFT JOIN ref_counts r ON r.source_column = m.source_column AND r.level = m.level
LEFT JOIN new_counts w ON w.source_column = m.source_column AND w.level = m.level
WHERE m.level IS NOT NULL
