SELECT iso_weekday, hour_of_day, count(total_amount) AS services,
       coalesce(sum(passenger_count), 0) AS passengers, avg(total_amount) AS mean_trip_amount,
       sum(trip_distance) / (sum(trip_seconds) / 3600) AS overall_mph
FROM (SELECT (slot // 24 + 1)::INT AS iso_weekday, (slot % 24)::INT AS hour_of_day FROM range(168) AS t(slot))
LEFT JOIN clean ON isodow(tpep_dropoff_datetime) = iso_weekday AND hour(tpep_dropoff_datetime) = hour_of_day
GROUP BY ALL
