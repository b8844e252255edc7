-- extends clean
SELECT split, id, manufacturer, model, fuel, title_status, transmission, drive, type, paint_color, state,
       odometer, car_age FROM split
