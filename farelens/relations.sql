-- Relations shared by the DuckDB statements in the sql/ folders, under the default rules.
WITH
-- Rows of all three trip tables, with NaN as null.
any_rows AS NOT MATERIALIZED (
    SELECT
        source_table, source_month, delivered_on, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
        store_and_fwd_flag, pulocationid, dolocationid, payment_type,
        nullif(COLUMNS('_count$|_distance$|^ratecodeid$|_amount$|^extra$|_tax$|_surcharge$|_fee$'), 'NaN'::DOUBLE)
    FROM (
        SELECT 'trips' AS source_table, * FROM trips
        UNION ALL BY NAME SELECT 'trips_reissued' AS source_table, * FROM trips_reissued
        UNION ALL BY NAME SELECT 'trips_late' AS source_table, * FROM trips_late
    )
),
-- The same with their derived columns and the list of the rules that they fail.
judged_rows AS NOT MATERIALIZED (
    SELECT
        *,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS trip_seconds,
        trip_distance / nullif(trip_seconds / 3600, 0) AS mph,
        CASE trunc(ratecodeid) WHEN 1 THEN 'regular' WHEN 2 THEN 'jfk' ELSE 'other' END AS rate_category,
        tpep_dropoff_datetime::DATE AS dropoff_date,
        strftime(tpep_dropoff_datetime, '%Y-%m') AS year_month,
        strftime(tpep_dropoff_datetime, '%G-%V') AS year_week,
        if(isodow(tpep_dropoff_datetime) >= 6, 2, 1) AS day_type,
        concat_ws(
            ',',
            if(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
               AND passenger_count IS NOT NULL, NULL, 'complete'),
            if(tpep_pickup_datetime >= TIMESTAMP '2022-01-01'
               AND tpep_dropoff_datetime <= TIMESTAMP '2022-03-31', NULL, 'period'),
            if(trip_seconds > 0, NULL, 'chronology'),
            if(trip_seconds >= 60, NULL, 'duration'),
            if(mph <= 100, NULL, 'speed'),
            if(trip_distance > 0, NULL, 'distance'),
            if(total_amount > 0 AND total_amount <= 5000, NULL, 'amount'),
            if(passenger_count > 0, NULL, 'passengers')
        ) AS failed_rules
    FROM any_rows
),
raw_rows AS NOT MATERIALIZED (
    SELECT * EXCLUDE (source_table, delivered_on) FROM judged_rows WHERE source_table = 'trips'
),
valid_records AS (SELECT DISTINCT * EXCLUDE (source_month) FROM raw_rows WHERE failed_rules = ''),
-- Plausible rows of all three tables. `trip` holds the six report columns and what derives from them.
plausible AS NOT MATERIALIZED (
    SELECT source_table, source_month, delivered_on,
           struct_pack(tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, ratecodeid,
                       total_amount, trip_seconds, rate_category, dropoff_date, year_month, year_week,
                       day_type) AS trip
    FROM judged_rows
    WHERE failed_rules = ''
),
-- Clean trips of the whole archive, of the period's files, and of the archive with all late deliveries.
clean AS (SELECT DISTINCT trip.* FROM plausible WHERE source_table = 'trips'),
period_clean AS (
    SELECT DISTINCT trip.* FROM plausible
    WHERE source_table = 'trips' AND source_month BETWEEN '2022-01' AND '2022-03'
),
merged_clean AS (
    SELECT trip.*, delivered_on
    FROM (
        SELECT trip, if(bool_or(source_table = 'trips'), NULL, min(delivered_on)) AS delivered_on
        FROM plausible WHERE source_table <> 'trips_reissued' GROUP BY trip
    )
),
clean_metrics AS (
    SELECT *, unnest(['time', 'distance', 'amount']) AS metric,
           unnest([trip_seconds, trip_distance, total_amount]) AS metric_value
    FROM clean
),
-- The unrounded weekly and monthly figures of the period's files.
period_weeks AS (
    SELECT year_week,
           min(trip_seconds) AS min_trip_time, max(trip_seconds) AS max_trip_time,
           avg(trip_seconds) AS mean_trip_time,
           min(trip_distance) AS min_trip_distance, max(trip_distance) AS max_trip_distance,
           avg(trip_distance) AS mean_trip_distance,
           min(total_amount) AS min_trip_amount, max(total_amount) AS max_trip_amount,
           avg(total_amount) AS mean_trip_amount,
           count(*) AS total_services,
           (count(*) - lag(count(*)) OVER weeks) / lag(count(*)) OVER weeks * 100 AS percentage_variation
    FROM period_clean
    GROUP BY year_week
    WINDOW weeks AS (ORDER BY year_week)
),
period_months AS (
    SELECT rate_category, year_month, day_type,
           count(*) AS services, sum(trip_distance) AS distances, sum(passenger_count) AS passengers
    FROM period_clean
    GROUP BY ALL
),
-- Requested periods with their dates, which are null unless real and written as YYYY-MM-DD.
requests AS (
    SELECT *,
           if(regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001',
              try_cast(start_date AS DATE), NULL)::TIMESTAMP AS first_day,
           if(regexp_full_match(end_date, '\d{4}-\d\d-\d\d') AND end_date >= '0001',
              try_cast(end_date AS DATE), NULL)::TIMESTAMP AS last_day
    FROM report_periods
),
-- Lines of saved weekly files with their fields as texts and, where they are decimal numbers, as doubles.
saved_lines AS (
    SELECT *,
           line_no = min(line_no) OVER file AS is_first,
           first(line_text) OVER file AS header,
           header = 'year_week|min_trip_time|max_trip_time|mean_trip_time|min_trip_distance|max_trip_distance|'
               || 'mean_trip_distance|min_trip_amount|max_trip_amount|mean_trip_amount|total_services|'
               || 'percentage_variation' AS header_ok,
           string_split(line_text, '|') AS fields,
           [if(regexp_full_match(field, '-?\d+(\.\d+)?([eE][+-]?\d+)?'), try_cast(field AS DOUBLE), NULL)
            FOR field IN fields] AS numbers
    FROM report_lines
    WINDOW file AS (PARTITION BY run_id, side ORDER BY line_no)
)
