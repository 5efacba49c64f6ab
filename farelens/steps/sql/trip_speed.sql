SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, mph FROM raw_rows
