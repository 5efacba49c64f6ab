SELECT run_id, side, header_ok, count(*) FILTER (is_data) AS data_lines,
       count(*) - 1 - data_lines AS malformed_lines,
       count(*) FILTER (is_data AND NOT regexp_full_match(fields[1], '\d{4}-\d{2,3}')) AS bad_labels,
       count(*) FILTER (is_data AND (numbers[4] BETWEEN numbers[2] AND numbers[3]) IS NOT TRUE) AS bad_means,
       count(*) FILTER (is_data AND NOT (regexp_full_match(fields[11], '\d{1,18}') AND numbers[11] > 0))
           AS bad_counts,
       header_ok AND data_lines > 0 AND malformed_lines + bad_labels + bad_means + bad_counts = 0 AS passed
FROM (SELECT *, NOT is_first AND len(fields) = 12 AS is_data FROM saved_lines)
GROUP BY run_id, side, header_ok
