SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, total_amount
FROM period_clean
WHERE rate_category = 'other'
