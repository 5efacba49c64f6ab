WITH kept AS (
    SELECT DISTINCT * FROM raw_rows
    WHERE failed_rules IN ('', 'period')
      AND tpep_pickup_datetime >= (source_month || '-01')::TIMESTAMP
      AND tpep_dropoff_datetime <= last_day((source_month || '-01')::DATE)::TIMESTAMP
)
SELECT source_month, file_rows AS raw_rows, count(year_week) AS kept_rows,
       count(DISTINCT year_week) AS week_count,
       count(*) FILTER (rate_category = 'regular') AS regular_rows,
       count(*) FILTER (rate_category = 'jfk') AS jfk_rows,
       count(*) FILTER (rate_category = 'other') AS other_rows,
       regular_rows > 0 AND jfk_rows > 0 AND other_rows > 0 AS accepted
FROM (SELECT source_month, count(*) AS file_rows FROM trips GROUP BY ALL) LEFT JOIN kept USING (source_month)
GROUP BY source_month, file_rows
