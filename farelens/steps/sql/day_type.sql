SELECT tpep_dropoff_datetime, if(dropoff_date IS NULL, NULL, day_type) AS day_type FROM raw_rows
