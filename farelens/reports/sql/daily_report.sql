WITH calendar AS (
    SELECT unnest(generate_series(min(dropoff_date), max(dropoff_date), INTERVAL 1 DAY))::DATE AS dropoff_date
    FROM clean
), daily AS (
    SELECT dropoff_date::VARCHAR AS year_month_day, count(total_amount) AS services,
           coalesce(sum(trip_distance), 0) AS distances, coalesce(sum(total_amount), 0) AS amounts
    FROM calendar LEFT JOIN clean USING (dropoff_date)
    GROUP BY dropoff_date
)
SELECT *,
       avg(services) OVER (ORDER BY year_month_day ROWS 6 PRECEDING) AS mean_services_7d,
       (sum(services) OVER w)::BIGINT AS running_services,
       (services - lag(services, 7) OVER w) / nullif(lag(services, 7) OVER w, 0) * 100 AS percentage_variation
FROM daily
WINDOW w AS (ORDER BY year_month_day)
