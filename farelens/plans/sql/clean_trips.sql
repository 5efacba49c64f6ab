SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       try_cast(trunc(ratecodeid) AS INT) AS ratecodeid, total_amount, trip_seconds AS trip_time_in_seconds
FROM period_clean
