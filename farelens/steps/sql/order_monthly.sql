SELECT rate_category, year_month, day_type, services FROM period_months ORDER BY ALL
