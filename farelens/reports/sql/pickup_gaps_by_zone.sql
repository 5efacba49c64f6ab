SELECT pulocationid, count(*) AS pickups, median(gap) AS median_gap_seconds, max(gap) AS max_gap_seconds,
       first(pickup ORDER BY gap DESC, pickup) FILTER (gap IS NOT NULL) AS max_gap_start,
       count(*) FILTER (gap > 3600) AS long_gaps
FROM (
    SELECT pulocationid, tpep_pickup_datetime AS pickup,
           (epoch_us(lead(tpep_pickup_datetime) OVER w) - epoch_us(tpep_pickup_datetime)) / 1e6 AS gap
    FROM valid_records
    WHERE pulocationid IS NOT NULL
    WINDOW w AS (PARTITION BY pulocationid ORDER BY tpep_pickup_datetime)
)
GROUP BY pulocationid
