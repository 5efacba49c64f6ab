SELECT year_week, round_even(COLUMNS('_trip_') * 100, 0) / 100, total_services,
       round_even(percentage_variation * 100, 0) / 100 AS percentage_variation
FROM period_weeks
ORDER BY year_week
