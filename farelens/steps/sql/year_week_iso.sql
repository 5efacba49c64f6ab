SELECT tpep_dropoff_datetime, year_week FROM raw_rows
