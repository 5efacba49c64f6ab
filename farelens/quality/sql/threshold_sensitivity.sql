WITH candidates AS (
    SELECT DISTINCT trip_seconds, mph,
        tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, total_amount
    FROM raw_rows
    WHERE NOT regexp_matches(failed_rules, 'period|chronology|distance|passengers') AND total_amount > 0
), limits AS (
    SELECT [30, 60, 120, 300][n // 16 + 1] AS min_seconds, [40, 60, 100, 150][n // 4 % 4 + 1] AS max_mph,
           [100, 500, 5000, 10000][n % 4 + 1] AS max_amount
    FROM range(64) AS t(n)
)
SELECT min_seconds, max_mph, max_amount, count(mph) AS kept,
       (SELECT count(*) FROM candidates) - count(mph) AS dropped, avg(trip_seconds) AS mean_trip_time,
       avg(trip_distance) AS mean_trip_distance, avg(total_amount) AS mean_trip_amount
FROM limits
LEFT JOIN candidates ON trip_seconds >= min_seconds AND mph <= max_mph AND total_amount <= max_amount
GROUP BY min_seconds, max_mph, max_amount
