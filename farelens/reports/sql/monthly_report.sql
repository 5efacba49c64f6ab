SELECT * FROM period_months ORDER BY rate_category, year_month, day_type
