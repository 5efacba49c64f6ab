WITH new_clean AS (
    SELECT DISTINCT trip.* FROM plausible
    WHERE source_table = 'trips_reissued'
       OR (source_table = 'trips' AND source_month NOT IN (SELECT source_month FROM trips_reissued))
),
weeks AS (
    SELECT year_week,
           min(trip_seconds) AS min_trip_time, max(trip_seconds) AS max_trip_time,
           avg(trip_seconds) AS mean_trip_time,
           min(trip_distance) AS min_trip_distance, max(trip_distance) AS max_trip_distance,
           avg(trip_distance) AS mean_trip_distance,
           min(total_amount) AS min_trip_amount, max(total_amount) AS max_trip_amount,
           avg(total_amount) AS mean_trip_amount,
           count(*) AS total_services,
           (count(*) - lag(count(*)) OVER in_order) / lag(count(*)) OVER in_order * 100 AS percentage_variation
    FROM new_clean
    GROUP BY year_week
    WINDOW in_order AS (ORDER BY year_week)
)
SELECT weeks.*, coalesce(lost.trips, 0) AS retracted, coalesce(gained.trips, 0) AS inserted
FROM weeks
LEFT JOIN (SELECT year_week, count(*) AS trips FROM (FROM clean EXCEPT FROM new_clean) GROUP BY ALL) AS lost
    USING (year_week)
LEFT JOIN (SELECT year_week, count(*) AS trips FROM (FROM new_clean EXCEPT FROM clean) GROUP BY ALL) AS gained
    USING (year_week)
