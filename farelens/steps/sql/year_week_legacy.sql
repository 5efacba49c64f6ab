SELECT tpep_dropoff_datetime, strftime(dropoff_date, '%Y-0%V') AS year_week FROM raw_rows
