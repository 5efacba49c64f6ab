SELECT tpep_pickup_datetime, tpep_dropoff_datetime, trip_seconds AS trip_time_in_seconds FROM raw_rows
