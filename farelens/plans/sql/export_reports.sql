SELECT 'weekly' AS output_name, year_week AS period_label, 0 AS day_type, total_services AS services,
       round_even(COLUMNS('_trip_|percentage_variation') * 100, 0) / 100
FROM period_weeks
UNION ALL BY NAME
SELECT CASE rate_category WHEN 'jfk' THEN 'JFK' WHEN 'regular' THEN 'Regular' ELSE 'Others' END AS output_name,
       year_month AS period_label, day_type, services, distances, passengers
FROM period_months
