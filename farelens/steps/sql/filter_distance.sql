SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, total_amount
FROM trips
WHERE trip_distance > 0 AND NOT isnan(trip_distance)
