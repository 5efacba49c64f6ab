SELECT run_id, count(*) AS row_count,
       3 - count(DISTINCT sheet) FILTER (sheet IN ('JFK', 'Regular', 'Others')) AS missing_sheets,
       count(*) FILTER (sheet NOT IN ('JFK', 'Regular', 'Others')) AS unknown_sheet_rows,
       count(*) FILTER (day_type IS NULL OR day_type NOT IN (1, 2)) AS bad_day_types,
       count(*) FILTER (year_month IS NULL OR services IS NULL
                        OR isnan(distances) IS NOT FALSE OR isnan(passengers) IS NOT FALSE) AS incomplete_rows,
       count(*) - count(DISTINCT (sheet, year_month, day_type)) AS repeated_keys,
       missing_sheets + unknown_sheet_rows + bad_day_types + incomplete_rows + repeated_keys = 0 AS passed
FROM report_sheets
GROUP BY run_id
