SELECT *, violations = 0 AS passed
FROM (
    SELECT 'weekly' AS report,
           unnest(['wrong_columns', 'no_rows', 'bad_labels', 'bad_means', 'bad_counts']) AS check_name,
           unnest([0, (count(*) = 0)::BIGINT,
                   count(*) FILTER (NOT regexp_full_match(year_week, '\d{4}-\d{2,3}')),
                   count(*) FILTER (mean_trip_time NOT BETWEEN min_trip_time AND max_trip_time),
                   count(*) FILTER (total_services <= 0)]) AS violations
    FROM period_weeks
    UNION ALL
    SELECT 'monthly',
           unnest(['wrong_columns', 'no_rows', 'missing_categories', 'bad_day_types']),
           unnest([0, (count(*) = 0)::BIGINT, 3 - count(DISTINCT rate_category),
                   count(*) FILTER (day_type NOT IN (1, 2))])
    FROM period_months
)
