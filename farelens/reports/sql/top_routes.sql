SELECT rate_category, year_month, (row_number() OVER w)::INT AS route_rank, pulocationid, dolocationid,
       origin.zone_name AS from_zone, destination.zone_name AS to_zone, services, mean_trip_amount
FROM (
    SELECT rate_category, year_month, pulocationid, dolocationid,
           count(*) AS services, avg(total_amount) AS mean_trip_amount
    FROM valid_records
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN zones AS origin ON origin.locationid = pulocationid
LEFT JOIN zones AS destination ON destination.locationid = dolocationid
WINDOW w AS (PARTITION BY rate_category, year_month ORDER BY services DESC, pulocationid, dolocationid)
QUALIFY route_rank <= 20
