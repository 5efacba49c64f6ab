SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, total_amount
FROM trips
WHERE total_amount > 0 AND total_amount <= 5000 AND NOT isnan(total_amount)
