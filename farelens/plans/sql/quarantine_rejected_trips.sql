SELECT source_month,
       tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, total_amount,
       failed_rules
FROM raw_rows
WHERE failed_rules <> ''
