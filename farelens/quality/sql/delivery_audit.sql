SELECT delivered_on, rows_read, rejected, coalesce(first_seen, 0) AS new_trips,
       rows_read - rejected - new_trips AS duplicates
FROM (
    SELECT delivered_on, count(*) AS rows_read, count(*) FILTER (failed_rules <> '') AS rejected
    FROM judged_rows
    WHERE source_table = 'trips_late'
    GROUP BY ALL
)
LEFT JOIN (SELECT delivered_on, count(*) AS first_seen FROM merged_clean GROUP BY ALL) USING (delivered_on)
