SELECT * EXCLUDE (percentage_variation) FROM period_weeks
