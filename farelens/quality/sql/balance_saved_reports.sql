WITH weekly AS (
    SELECT run_id, side, count(*) AS counted_lines, try_cast(sum(fields[11]::BIGINT) AS BIGINT) AS weekly_services
    FROM saved_lines
    WHERE NOT is_first AND len(fields) = 12 AND regexp_full_match(fields[11], '[0-9]{1,18}')
    GROUP BY ALL
),
monthly AS (
    SELECT run_id, count(services) AS counted_rows, try_cast(sum(services) AS BIGINT) AS monthly_services
    FROM report_sheets
    WHERE sheet IN ('JFK', 'Regular', 'Others')
    GROUP BY ALL
)
SELECT run_id, side, coalesce(counted_lines, 0) AS weekly_lines, weekly_services,
       coalesce(counted_rows, 0) AS monthly_rows, monthly_services,
       try_cast(weekly_services::HUGEINT - monthly_services AS BIGINT) AS difference,
       CASE WHEN weekly_lines = 0 THEN 'no_weekly' WHEN monthly_rows = 0 THEN 'no_monthly'
            WHEN difference = 0 THEN 'balanced' ELSE 'unbalanced' END AS status
FROM (
    SELECT run_id, unnest(['baseline', 'candidate']) AS side
    FROM (SELECT run_id FROM report_lines UNION SELECT run_id FROM report_sheets)
)
LEFT JOIN weekly USING (run_id, side)
LEFT JOIN monthly USING (run_id)
