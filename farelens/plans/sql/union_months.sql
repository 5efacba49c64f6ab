SELECT 'trips' AS source_table, * FROM trips
UNION ALL BY NAME SELECT 'trips_reissued' AS source_table, * FROM trips_reissued
UNION ALL BY NAME SELECT 'trips_late' AS source_table, * FROM trips_late
