SELECT *,
       (regular_services - lag(regular_services) OVER w) / lag(total_services) OVER w * 100 AS regular_points,
       (jfk_services - lag(jfk_services) OVER w) / lag(total_services) OVER w * 100 AS jfk_points,
       (other_services - lag(other_services) OVER w) / lag(total_services) OVER w * 100 AS other_points
FROM (
    SELECT year_week,
           count(*) FILTER (rate_category = 'regular') AS regular_services,
           count(*) FILTER (rate_category = 'jfk') AS jfk_services,
           count(*) FILTER (rate_category = 'other') AS other_services,
           count(*) AS total_services
    FROM clean
    GROUP BY year_week
)
WINDOW w AS (ORDER BY year_week)
