SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, total_amount
FROM trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2022-01-01' AND tpep_dropoff_datetime <= TIMESTAMP '2022-03-31'
