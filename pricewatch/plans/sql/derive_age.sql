SELECT id, scraped_at, 2024 - year AS car_age FROM vehicle_listings
