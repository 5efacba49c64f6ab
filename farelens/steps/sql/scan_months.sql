SELECT * EXCLUDE (source_month) FROM trips WHERE source_month BETWEEN '2022-01' AND '2022-03'
