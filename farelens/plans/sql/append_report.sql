SELECT rate_category, year_month, day_type,
       count(*) AS services, sum(trip_distance) AS distances, sum(passenger_count) AS passengers
FROM (SELECT DISTINCT source_table, trip.* FROM plausible WHERE source_table <> 'trips_reissued')
GROUP BY source_table, rate_category, year_month, day_type
