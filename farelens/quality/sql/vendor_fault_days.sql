SELECT *, faulty_rows / row_count AS fault_rate,
       sum(faulty_rows) OVER earlier / sum(row_count) OVER earlier AS baseline_rate,
       (row_count >= 10 AND fault_rate > 2 * baseline_rate) IS TRUE AS alert
FROM (
    SELECT vendorid, dropoff_date, count(*) AS row_count,
           count(*) FILTER (failed_rules NOT IN ('', 'period')) AS faulty_rows
    FROM raw_rows
    WHERE vendorid IS NOT NULL AND dropoff_date IS NOT NULL
    GROUP BY ALL
)
WINDOW earlier AS (PARTITION BY vendorid ORDER BY dropoff_date
                   RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
