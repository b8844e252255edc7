-- extends clean
SELECT * FROM clean
UNION ALL
SELECT * FROM clean
WHERE CAST('0x' || substr(md5(concat('sample:42:', CAST(id AS VARCHAR))), 1, 8) AS BIGINT) % 10000 < 2000
