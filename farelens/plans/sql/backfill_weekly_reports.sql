WITH taken AS (
    SELECT DISTINCT request_id, year_week, trip_seconds,
        tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, total_amount
    FROM requests
    JOIN raw_rows ON tpep_pickup_datetime >= first_day AND tpep_dropoff_datetime <= last_day
        AND source_month BETWEEN strftime(first_day, '%Y-%m') AND strftime(last_day, '%Y-%m')
    WHERE failed_rules IN ('', 'period')
)
SELECT request_id, year_week, round_even(COLUMNS('_trip_') * 100, 0) / 100, total_services,
       round_even(percentage_variation * 100, 0) / 100 AS percentage_variation
FROM (
    SELECT request_id, year_week,
           min(trip_seconds) AS min_trip_time, max(trip_seconds) AS max_trip_time,
           avg(trip_seconds) AS mean_trip_time,
           min(trip_distance) AS min_trip_distance, max(trip_distance) AS max_trip_distance,
           avg(trip_distance) AS mean_trip_distance,
           min(total_amount) AS min_trip_amount, max(total_amount) AS max_trip_amount,
           avg(total_amount) AS mean_trip_amount,
           count(*) AS total_services,
           (count(*) - lag(count(*)) OVER weeks) / lag(count(*)) OVER weeks * 100 AS percentage_variation
    FROM taken
    GROUP BY request_id, year_week
    WINDOW weeks AS (PARTITION BY request_id ORDER BY year_week)
)
