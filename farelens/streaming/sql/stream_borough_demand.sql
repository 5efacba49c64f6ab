SELECT coalesce(borough, 'Unknown') AS borough,
       time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) - to_minutes(earlier) AS window_start,
       count(*) AS pickups, sum(passenger_count) AS passengers
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM raw_rows WHERE failed_rules = '')
LEFT JOIN zones ON locationid = pulocationid
GROUP BY ALL
