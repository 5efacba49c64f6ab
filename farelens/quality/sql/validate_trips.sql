SELECT source_month, check_name, count(*) AS rows_checked,
       count(*) FILTER (
           CASE check_name
               WHEN 'calendar_keys' THEN tpep_dropoff_datetime IS NULL
               WHEN 'week_label' THEN (isoyear(tpep_dropoff_datetime) BETWEEN 1000 AND 9999) IS NOT TRUE
               ELSE list_contains(string_split(failed_rules, ','), check_name)
           END
       ) AS violations,
       violations = 0 AS passed
FROM (
    SELECT *, unnest(['complete', 'period', 'chronology', 'duration', 'speed', 'distance', 'amount',
                      'passengers', 'calendar_keys', 'week_label']) AS check_name
    FROM raw_rows
)
GROUP BY source_month, check_name
