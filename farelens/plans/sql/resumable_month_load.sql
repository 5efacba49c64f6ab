WITH first_seen AS (SELECT min(source_month) AS source_month FROM plausible WHERE source_table = 'trips' GROUP BY trip)
SELECT source_month, rows_read, rejected, coalesce(new_trips, 0) AS inserted,
       rows_read - rejected - inserted AS duplicates,
       (sum(inserted) OVER (ORDER BY source_month))::BIGINT AS table_rows
FROM (SELECT source_month, count(*) AS rows_read, count(*) FILTER (failed_rules <> '') AS rejected
      FROM raw_rows GROUP BY ALL)
LEFT JOIN (SELECT source_month, count(*) AS new_trips FROM first_seen GROUP BY ALL) USING (source_month)
