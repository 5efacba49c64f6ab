SELECT vendorid, dropoff_date, if(failed_rules = '', 'passed', split_part(failed_rules, ',', 1)) AS outcome,
       count(*) AS row_count
FROM raw_rows
GROUP BY ALL
