SELECT year_week, metric, (row_number() OVER w)::INT AS trip_rank, metric_value,
       tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, total_amount
FROM clean_metrics
WINDOW w AS (
    PARTITION BY year_week, metric
    ORDER BY metric_value DESC, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
             ratecodeid NULLS LAST, total_amount
)
QUALIFY trip_rank <= 10
