WITH cells AS (
    SELECT source_month, column_name, number::VARCHAR AS text, isnan(number) AS is_nan,
           nullif(number, 'NaN'::DOUBLE) + 0 AS number
    FROM (SELECT source_month, COLUMNS(lambda name: name NOT SIMILAR TO '.*(month|datetime|flag)')::DOUBLE FROM trips)
    UNPIVOT INCLUDE NULLS (number FOR column_name IN (COLUMNS(* EXCLUDE (source_month))))
    UNION ALL BY NAME
    SELECT source_month, column_name, moment::VARCHAR AS text, moment
    FROM trips UNPIVOT INCLUDE NULLS (moment FOR column_name IN (tpep_pickup_datetime, tpep_dropoff_datetime))
    UNION ALL BY NAME
    SELECT source_month, 'store_and_fwd_flag' AS column_name, store_and_fwd_flag AS text FROM trips
)
SELECT source_month, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (is_nan) AS nan_count,
       count(DISTINCT coalesce(number::VARCHAR, text)) FILTER (is_nan IS NOT TRUE) AS distinct_count,
       min(number) AS min_number, max(number) AS max_number, min(moment) AS min_time, max(moment) AS max_time
FROM cells
GROUP BY ALL
