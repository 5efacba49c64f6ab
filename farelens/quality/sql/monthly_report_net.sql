WITH reversals AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
           -total_amount AS total_amount, count(*) AS reversals
    FROM (SELECT DISTINCT * EXCLUDE (source_month) FROM raw_rows WHERE total_amount < 0)
    GROUP BY ALL
),
charges AS (
    SELECT *, coalesce(reversals, 0) < row_number() OVER (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount
        ORDER BY passenger_count, trip_distance, ratecodeid NULLS FIRST
    ) AS stands
    FROM valid_records
    LEFT JOIN reversals
        USING (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, total_amount)
)
SELECT rate_category, year_month, day_type, count(*) AS services, sum(total_amount) AS amounts,
       count(*) FILTER (stands) AS net_services, sum(if(stands, total_amount, 0)) AS net_amounts
FROM (
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, total_amount,
           rate_category, year_month, day_type, bool_or(stands) AS stands
    FROM charges
    GROUP BY ALL
)
GROUP BY ALL
