SELECT id, scraped_at,
       coalesce(manufacturer, 'unknown') AS manufacturer, coalesce(model, 'unknown') AS model,
       coalesce(fuel, 'unknown') AS fuel, coalesce(title_status, 'unknown') AS title_status,
       coalesce(transmission, 'unknown') AS transmission, coalesce(drive, 'unknown') AS drive,
       coalesce(type, 'unknown') AS type, coalesce(paint_color, 'unknown') AS paint_color,
       coalesce(state, 'unknown') AS state
FROM vehicle_listings
