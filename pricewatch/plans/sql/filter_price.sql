SELECT id, scraped_at, price FROM vehicle_listings WHERE price > 500 AND price < 100000
