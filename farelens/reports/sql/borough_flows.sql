SELECT *, services / sum(services) OVER (PARTITION BY year_month, from_borough) AS origin_share
FROM (
    SELECT year_month, coalesce(origin.borough, 'Unknown') AS from_borough,
           coalesce(destination.borough, 'Unknown') AS to_borough,
           count(*) AS services, sum(trip_distance) AS distances, sum(passenger_count) AS passengers
    FROM valid_records
    LEFT JOIN zones AS origin ON origin.locationid = pulocationid
    LEFT JOIN zones AS destination ON destination.locationid = dolocationid
    GROUP BY ALL
)
