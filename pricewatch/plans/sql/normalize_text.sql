-- extends clean
SELECT id, scraped_at, m AS model FROM norm
