SELECT source_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
       CASE WHEN bool_and(is_new) THEN 'added' WHEN NOT bool_or(is_new) THEN 'removed' ELSE 'changed' END
           AS change_type,
       count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
       round_even(sum(total_amount) FILTER (NOT is_new) * 100, 0) / 100 AS old_amount,
       round_even(sum(total_amount) FILTER (is_new) * 100, 0) / 100 AS new_amount
FROM (
    SELECT *, source_table = 'trips_reissued' AS is_new,
           [passenger_count, trip_distance, ratecodeid, total_amount] AS figures
    FROM any_rows
    WHERE source_month IN (SELECT source_month FROM trips_reissued)
)
GROUP BY ALL
HAVING list(figures ORDER BY figures) FILTER (is_new)
    IS DISTINCT FROM list(figures ORDER BY figures) FILTER (NOT is_new)
