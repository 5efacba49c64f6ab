SELECT rate_category, year_month, day_type,
       count(*) FILTER (is_new) AS services, sum(if(is_new, trip_distance, 0)) AS distances,
       sum(if(is_new, passenger_count, 0)) AS passengers,
       count(*) FILTER (NOT is_new) AS old_services, sum(if(is_new, 0, trip_distance)) AS old_distances,
       sum(if(is_new, 0, passenger_count)) AS old_passengers
FROM (
    SELECT false AS is_new, * FROM clean
    UNION
    SELECT true, trip.* FROM plausible
    WHERE source_table = 'trips_reissued'
       OR (source_table = 'trips' AND source_month NOT IN (SELECT source_month FROM trips_reissued))
)
GROUP BY ALL
