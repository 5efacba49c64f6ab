SELECT tpep_dropoff_datetime, year_month FROM raw_rows
