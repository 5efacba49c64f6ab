SELECT rate_category, count(total_amount) AS services, coalesce(sum(trip_distance), 0) AS distances,
       coalesce(sum(total_amount), 0) AS amounts, count(total_amount) - count(ratecodeid) AS missing_codes,
       min(tpep_dropoff_datetime) AS first_dropoff, max(tpep_dropoff_datetime) AS last_dropoff
FROM (SELECT unnest(['regular', 'jfk', 'other']) AS rate_category) LEFT JOIN clean USING (rate_category)
GROUP BY rate_category
