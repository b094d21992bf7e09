WITH $facts, $days_out,
daily AS (
    SELECT pickup_location_key, car_key, date, sum(quantity) AS cars,
           (max(sum(quantity)) OVER (PARTITION BY pickup_location_key, car_key))::BIGINT AS peak_cars
    FROM days_out
    GROUP BY pickup_location_key, car_key, date
)
SELECT pickup_location_key, car_key, peak_cars, min(date) FILTER (cars = peak_cars) AS first_peak_date,
       count(*) FILTER (cars = peak_cars) AS peak_days, sum(cars)::BIGINT AS car_days,
       sum(cars) / (peak_cars * (max(date) - min(date) + 1)) AS utilization
FROM daily
GROUP BY pickup_location_key, car_key, peak_cars
