SELECT * EXCLUDE (rate_category) FROM period_months WHERE rate_category = 'regular' ORDER BY ALL
