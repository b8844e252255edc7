-- extends clean
SELECT id, split FROM split
