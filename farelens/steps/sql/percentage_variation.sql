SELECT year_week, total_services, percentage_variation FROM period_weeks
