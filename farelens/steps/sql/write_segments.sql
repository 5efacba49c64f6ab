SELECT CASE rate_category WHEN 'jfk' THEN 'JFK' WHEN 'regular' THEN 'Regular' ELSE 'Others' END AS sheet,
       * EXCLUDE (rate_category)
FROM period_months
