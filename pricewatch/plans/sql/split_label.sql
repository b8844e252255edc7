-- extends clean
SELECT id, price AS label, manufacturer, model, fuel, title_status, transmission, drive, type,
       paint_color, state, odometer, car_age FROM clean
