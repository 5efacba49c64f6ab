-- Each price is the slope of the amount on what the other quantity leaves unexplained of its own.
WITH metered AS (
    SELECT rate_category, total_amount AS amount, trip_distance AS miles, trip_seconds / 60 AS duration
    FROM clean
    WHERE trip_seconds <= 10800
), residuals AS (
    SELECT *,
           miles - duration * regr_slope(miles, duration) OVER category AS own_miles,
           duration - miles * regr_slope(duration, miles) OVER category AS own_duration,
           pow(nullif(corr(miles, duration) OVER category, 'NaN'), 2) < 1 - 1e-12 AS is_unique
    FROM metered
    WINDOW category AS (PARTITION BY rate_category)
), prices AS (
    SELECT rate_category, regr_slope(amount, own_miles) AS per_mile, regr_slope(amount, own_duration) AS per_minute,
           avg(amount) - per_mile * avg(miles) - per_minute * avg(duration) AS base_amount
    FROM residuals
    WHERE is_unique
    GROUP BY rate_category
)
SELECT rate_category, count(*) AS services, base_amount, per_mile, per_minute,
       sqrt(avg(pow(amount - base_amount - per_mile * miles - per_minute * duration, 2))) AS rmse
FROM metered LEFT JOIN prices USING (rate_category)
GROUP BY ALL
