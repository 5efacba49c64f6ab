WITH weeks AS (
    SELECT run_id, side, fields[1] AS year_week, string_split(header, '|') AS titles, fields, numbers
    FROM saved_lines
    WHERE NOT is_first AND len(fields) = 12
      AND run_id IN (SELECT run_id FROM saved_lines WHERE is_first AND header_ok GROUP BY ALL HAVING count(*) = 2)
    QUALIFY line_no = min(line_no) OVER (PARTITION BY run_id, side, fields[1])
), cells AS (
    SELECT run_id, side, year_week, unnest(titles) AS column_name, unnest(fields) AS text,
           unnest(numbers) AS number
    FROM weeks
)
SELECT run_id, year_week, column_name, 'changed' AS finding,
       nullif(a.text, '') AS baseline_value, nullif(b.text, '') AS candidate_value
FROM (FROM cells WHERE side = 'baseline') AS a
JOIN (FROM cells WHERE side = 'candidate') AS b USING (run_id, year_week, column_name)
WHERE a.text <> b.text AND (a.number = b.number) IS NOT TRUE
UNION ALL
SELECT run_id, year_week, 'year_week', 'only_' || min(side), NULL, NULL
FROM weeks
GROUP BY run_id, year_week
HAVING count(*) = 1
