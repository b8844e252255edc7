SELECT id, price, year, manufacturer, model, condition, cylinders, fuel, odometer, title_status,
       transmission, drive, size, type, paint_color, state, posting_date, scraped_at
FROM vehicle_listings
