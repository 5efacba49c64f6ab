SELECT source_month, year_month,
       datediff('month', (year_month || '-01')::DATE, (source_month || '-01')::DATE)::INT AS months_late,
       count(*) AS row_count, count(DISTINCT trip) AS distinct_trips,
       count(DISTINCT trip) FILTER (NOT in_own_file) AS missed_trips
FROM (
    SELECT source_month, year_month,
           struct_pack(tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
                       total_amount) AS trip,
           bool_or(source_month = year_month) OVER (PARTITION BY trip) AS in_own_file
    FROM raw_rows
    WHERE tpep_dropoff_datetime IS NOT NULL
)
GROUP BY source_month, year_month
