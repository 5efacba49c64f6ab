WITH steps AS (
    SELECT unnest(range(1, 11))::INT AS step_no,
           unnest(['duplicate', 'complete', 'period', 'chronology', 'duration', 'speed', 'distance', 'amount',
                   'passengers', 'kept']) AS outcome
), outcomes AS (
    SELECT CASE WHEN row_number() OVER copies > 1 THEN 'duplicate'
                WHEN failed_rules = '' THEN 'kept'
                ELSE split_part(failed_rules, ',', 1) END AS fate
    FROM raw_rows
    WINDOW copies AS (PARTITION BY
        tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, total_amount)
)
SELECT *, (sum(row_count) OVER () - sum(if(outcome = 'kept', 0, row_count)) OVER (ORDER BY step_no))::BIGINT
          AS rows_left
FROM (SELECT step_no, outcome, count(fate) AS row_count FROM steps LEFT JOIN outcomes ON fate = outcome
      GROUP BY ALL)
