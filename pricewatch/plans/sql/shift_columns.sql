-- extends clean
SELECT id, odometer * 1.5 AS odometer, car_age + 5 AS car_age FROM split WHERE split = 'test'
