SELECT rate_category, year_month, day_type,
       count(*) AS services, sum(trip_distance) AS distances, sum(passenger_count) AS passengers,
       count(delivered_on) AS late_services
FROM merged_clean
GROUP BY ALL
