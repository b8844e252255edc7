-- extends clean
SELECT * FROM clean
