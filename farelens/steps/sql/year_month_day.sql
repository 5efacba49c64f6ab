SELECT tpep_dropoff_datetime, dropoff_date::VARCHAR AS year_month_day FROM raw_rows
