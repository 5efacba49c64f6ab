SELECT coalesce(clean.rate_category, 'all') AS rate_category, coalesce(clean.year_month, 'all') AS year_month,
       coalesce(clean.day_type, 0) AS day_type,
       count(*) AS services, sum(trip_distance) AS distances, sum(passenger_count) AS passengers,
       count(DISTINCT dropoff_date) AS active_days, services / active_days AS services_per_day,
       services / (SELECT count(*) FROM clean) AS service_share
FROM clean
GROUP BY CUBE (clean.rate_category, clean.year_month, clean.day_type)
HAVING count(*) > 0
