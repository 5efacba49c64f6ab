SELECT rate_category, year_month, day_type,
       count(*) AS services, sum(trip_distance) AS distances, sum(passenger_count) AS passengers,
       count(*) FILTER (tpep_dropoff_datetime > TIMESTAMP '2022-03-31') AS end_day_services
FROM (
    SELECT DISTINCT rate_category, year_month, day_type,
        tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, total_amount
    FROM raw_rows
    WHERE source_month BETWEEN '2022-01' AND '2022-03' AND failed_rules IN ('', 'period')
      AND tpep_pickup_datetime >= TIMESTAMP '2022-01-01' AND tpep_dropoff_datetime < TIMESTAMP '2022-04-01'
)
GROUP BY ALL
