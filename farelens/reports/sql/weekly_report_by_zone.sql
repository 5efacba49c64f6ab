WITH zoned AS (SELECT * FROM valid_records WHERE pulocationid IS NOT NULL),
grid AS (
    SELECT pulocationid, strftime(unnest(mondays), '%G-%V') AS year_week
    FROM (
        SELECT DISTINCT pulocationid,
               (SELECT generate_series(date_trunc('week', min(dropoff_date)), max(dropoff_date), INTERVAL 7 DAY)
                FROM zoned) AS mondays
        FROM zoned
    )
), weekly AS (
    SELECT pulocationid, year_week, zone_name, count(total_amount) AS total_services,
           avg(trip_seconds) AS mean_trip_time, avg(trip_distance) AS mean_trip_distance,
           avg(total_amount) AS mean_trip_amount
    FROM grid LEFT JOIN zoned USING (pulocationid, year_week) LEFT JOIN zones ON locationid = pulocationid
    GROUP BY ALL
)
SELECT *, (total_services - lag(total_services) OVER w) / nullif(lag(total_services) OVER w, 0) * 100
          AS percentage_variation
FROM weekly
WINDOW w AS (PARTITION BY pulocationid ORDER BY year_week)
