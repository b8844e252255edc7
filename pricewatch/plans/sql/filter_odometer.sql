SELECT id, scraped_at, odometer FROM vehicle_listings WHERE NOT isnan(odometer) AND odometer > 0 AND odometer < 300000
