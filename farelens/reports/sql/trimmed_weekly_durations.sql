WITH RECURSIVE trimming AS (
    SELECT year_week, count(*) AS services, count(*) AS kept, 0 AS round_count, avg(trip_seconds) AS mean,
           stddev_pop(trip_seconds) AS deviation, min(trip_seconds) AS shortest, max(trip_seconds) AS longest
    FROM clean
    GROUP BY year_week
    UNION ALL
    SELECT year_week, services, count(*), round_count + 1, avg(trip_seconds),
           stddev_pop(trip_seconds), min(trip_seconds), max(trip_seconds)
    FROM trimming JOIN clean USING (year_week)
    WHERE trip_seconds BETWEEN shortest AND longest AND abs(trip_seconds - mean) <= 4 * deviation
    GROUP BY year_week, services, kept, round_count
    HAVING count(*) < kept
)
SELECT year_week, services, kept, round_count, mean AS mean_trip_time, longest AS max_trip_time
FROM trimming
QUALIFY kept = min(kept) OVER (PARTITION BY year_week)
