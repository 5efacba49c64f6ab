SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid, total_amount,
       sum(times)::BIGINT AS copies, count(*) AS variants,
       concat_ws(
           ',',
           if(count(DISTINCT [airport_fee]) > 1, 'airport_fee', NULL),
           if(count(DISTINCT [congestion_surcharge]) > 1, 'congestion_surcharge', NULL),
           if(count(DISTINCT [dolocationid]) > 1, 'dolocationid', NULL),
           if(count(DISTINCT [extra]) > 1, 'extra', NULL),
           if(count(DISTINCT [fare_amount]) > 1, 'fare_amount', NULL),
           if(count(DISTINCT [improvement_surcharge]) > 1, 'improvement_surcharge', NULL),
           if(count(DISTINCT [mta_tax]) > 1, 'mta_tax', NULL),
           if(count(DISTINCT [payment_type]) > 1, 'payment_type', NULL),
           if(count(DISTINCT [pulocationid]) > 1, 'pulocationid', NULL),
           if(count(DISTINCT [store_and_fwd_flag]) > 1, 'store_and_fwd_flag', NULL),
           if(count(DISTINCT [tip_amount]) > 1, 'tip_amount', NULL),
           if(count(DISTINCT [tolls_amount]) > 1, 'tolls_amount', NULL),
           if(count(DISTINCT [vendorid]) > 1, 'vendorid', NULL)
       ) AS differing_columns
FROM (SELECT * EXCLUDE (source_month), count(*) AS times FROM raw_rows GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
