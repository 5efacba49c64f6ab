SELECT lookup_id, as_of, rate_category, year_month, day_type, count(*) AS services,
       sum(trip_distance) AS distances, sum(passenger_count) AS passengers, max(arrival) AS valid_from
FROM report_dates
JOIN (
    SELECT trip.*, min(coalesce(delivered_on, DATE '2022-04-04')) AS arrival
    FROM plausible
    WHERE source_table <> 'trips_reissued'
    GROUP BY ALL
) ON arrival <= as_of
GROUP BY ALL
