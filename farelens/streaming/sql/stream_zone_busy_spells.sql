WITH marked AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup, passenger_count,
           tpep_pickup_datetime > lag(tpep_pickup_datetime) OVER w + INTERVAL 600 SECOND AS opens_spell
    FROM raw_rows
    WHERE failed_rules = '' AND pulocationid IS NOT NULL
    WINDOW w AS (PARTITION BY pulocationid ORDER BY tpep_pickup_datetime)
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
       count(*) AS pickups, sum(passenger_count) AS passengers
FROM (SELECT *, count(*) FILTER (opens_spell) OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell
      FROM marked)
GROUP BY pulocationid, spell
