SELECT run_id, count(*) FILTER (side = 'baseline') AS baseline_lines,
       count(*) FILTER (side = 'candidate') AS candidate_lines,
       CASE WHEN count(DISTINCT side) < 2 THEN 'missing_file'
            WHEN count(DISTINCT header) > 1 THEN 'header_differs'
            WHEN baseline_lines <> candidate_lines THEN 'line_count_differs'
            ELSE 'match' END AS verdict
FROM saved_lines
GROUP BY run_id
