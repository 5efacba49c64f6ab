SELECT year_week, total_services, lag(year_week) OVER w AS previous_week,
       lag(total_services) OVER w AS previous_services
FROM period_weeks
WINDOW w AS (ORDER BY year_week)
