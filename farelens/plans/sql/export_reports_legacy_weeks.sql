SELECT label AS year_week, round_even(COLUMNS('_trip_') * 100, 0) / 100, total_services,
       round_even(percentage_variation * 100, 0) / 100 AS percentage_variation
FROM (
    SELECT label,
           min(trip_seconds) AS min_trip_time, max(trip_seconds) AS max_trip_time,
           avg(trip_seconds) AS mean_trip_time,
           min(trip_distance) AS min_trip_distance, max(trip_distance) AS max_trip_distance,
           avg(trip_distance) AS mean_trip_distance,
           min(total_amount) AS min_trip_amount, max(total_amount) AS max_trip_amount,
           avg(total_amount) AS mean_trip_amount,
           count(*) AS total_services,
           (count(*) - lag(count(*)) OVER weeks) / lag(count(*)) OVER weeks * 100 AS percentage_variation
    FROM (SELECT *, strftime(dropoff_date, '%Y-0%V') AS label FROM period_clean)
    GROUP BY label
    WINDOW weeks AS (ORDER BY label)
)
