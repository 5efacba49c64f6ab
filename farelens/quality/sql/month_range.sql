SELECT request_id, year_month, first_day AS period_start, last_day AS period_end,
       coalesce(file_rows, 0) AS file_rows, if(file_rows > 0, 'ready', 'missing_file') AS status
FROM (
    SELECT *, strftime(unnest(generate_series(date_trunc('month', first_day), last_day, INTERVAL 1 MONTH)),
                       '%Y-%m') AS year_month
    FROM requests
    WHERE first_day <= last_day
)
LEFT JOIN (SELECT source_month AS year_month, count(*) AS file_rows FROM trips GROUP BY ALL) USING (year_month)
UNION ALL
SELECT request_id, 'none', NULL, NULL, NULL, if(first_day > last_day, 'reversed', 'bad_date')
FROM requests
WHERE (first_day <= last_day) IS NOT TRUE
