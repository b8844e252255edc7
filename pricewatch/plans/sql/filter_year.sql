SELECT id, scraped_at, year FROM vehicle_listings WHERE NOT isnan(year) AND year >= 1990 AND year <= 2024
