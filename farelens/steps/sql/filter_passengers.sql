SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, total_amount
FROM trips
WHERE passenger_count > 0 AND NOT isnan(passenger_count)
