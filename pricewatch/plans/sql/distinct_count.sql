-- extends clean
SELECT 'manufacturer' AS column_name, count(DISTINCT manufacturer) AS distinct_count FROM clean
UNION ALL SELECT 'model', count(DISTINCT model) FROM clean
UNION ALL SELECT 'fuel', count(DISTINCT fuel) FROM clean
UNION ALL SELECT 'title_status', count(DISTINCT title_status) FROM clean
UNION ALL SELECT 'transmission', count(DISTINCT transmission) FROM clean
UNION ALL SELECT 'drive', count(DISTINCT drive) FROM clean
UNION ALL SELECT 'type', count(DISTINCT type) FROM clean
UNION ALL SELECT 'paint_color', count(DISTINCT paint_color) FROM clean
UNION ALL SELECT 'state', count(DISTINCT state) FROM clean
