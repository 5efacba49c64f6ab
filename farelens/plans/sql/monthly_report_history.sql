SELECT rate_category, year_month, day_type, (sum(count(*)) OVER w)::BIGINT AS services,
       sum(sum(trip_distance)) OVER w AS distances, sum(sum(passenger_count)) OVER w AS passengers,
       valid_from, lead(valid_from) OVER w AS valid_to
FROM (
    SELECT trip.*, min(coalesce(delivered_on, DATE '2022-04-04')) AS valid_from
    FROM plausible
    WHERE source_table <> 'trips_reissued'
    GROUP BY ALL
)
GROUP BY rate_category, year_month, day_type, valid_from
WINDOW w AS (PARTITION BY rate_category, year_month, day_type ORDER BY valid_from)
