SELECT year_week,
       min(trip_seconds) AS min_trip_time, max(trip_seconds) AS max_trip_time,
       avg(trip_seconds) AS mean_trip_time,
       min(trip_distance) AS min_trip_distance, max(trip_distance) AS max_trip_distance,
       avg(trip_distance) AS mean_trip_distance,
       min(total_amount) AS min_trip_amount, max(total_amount) AS max_trip_amount,
       avg(total_amount) AS mean_trip_amount,
       count(*) AS total_services,
       (count(*) - lag(count(*)) OVER weeks) / lag(count(*)) OVER weeks * 100 AS percentage_variation,
       count(delivered_on) AS late_services
FROM merged_clean
GROUP BY year_week
WINDOW weeks AS (ORDER BY year_week)
