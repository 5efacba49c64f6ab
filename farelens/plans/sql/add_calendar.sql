SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, total_amount,
       rate_category, year_month, dropoff_date::VARCHAR AS year_month_day, year_week,
       strftime(dropoff_date, '%Y-0%V') AS legacy_year_week, day_type
FROM period_clean
