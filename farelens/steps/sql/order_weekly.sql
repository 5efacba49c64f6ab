SELECT strftime(dropoff_date, '%Y-0%V') AS year_week, count(*) AS total_services
FROM period_clean
GROUP BY ALL
ORDER BY ALL
