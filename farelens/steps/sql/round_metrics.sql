SELECT year_week, round_even(COLUMNS('_trip_') * 100, 0) / 100, total_services FROM period_weeks
