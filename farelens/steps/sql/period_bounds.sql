SELECT source_month, TIMESTAMP '2022-01-01' AS period_start, TIMESTAMP '2022-03-31' AS period_end,
       count(*) FILTER (tpep_pickup_datetime < TIMESTAMP '2022-01-01') AS start_too_early,
       count(*) FILTER (tpep_dropoff_datetime > TIMESTAMP '2022-03-31') AS end_too_late
FROM trips
GROUP BY source_month
