SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, total_amount,
       rate_category, floor(trip_distance)::BIGINT AS whole_miles, count(*) OVER peers AS peer_count,
       quantile_cont(total_amount, 0.75) OVER peers
           + 3 * (quantile_cont(total_amount, 0.75) OVER peers - quantile_cont(total_amount, 0.25) OVER peers)
           AS upper_fence
FROM clean
WINDOW peers AS (PARTITION BY rate_category, floor(trip_distance))
QUALIFY peer_count >= 20 AND total_amount - upper_fence > 0.001
