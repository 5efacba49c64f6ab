WITH RECURSIVE records AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime) AS id
    FROM (
        SELECT DISTINCT vendorid, pulocationid, dolocationid, trip_distance, total_amount,
                        tpep_pickup_datetime, tpep_dropoff_datetime
        FROM raw_rows
    )
    WHERE COLUMNS(*) IS NOT NULL
), links AS MATERIALIZED (
    SELECT a.id, b.id AS neighbour
    FROM records AS a JOIN records AS b USING (vendorid, pulocationid, dolocationid, trip_distance, total_amount)
    WHERE a.id <> b.id
      AND abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 5000000
      AND abs(epoch_us(a.tpep_dropoff_datetime) - epoch_us(b.tpep_dropoff_datetime)) <= 5000000
), reached AS (
    SELECT id AS origin, id FROM links
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (id)
)
SELECT member.* EXCLUDE (id), cluster_size,
       kept.tpep_pickup_datetime AS kept_pickup, kept.tpep_dropoff_datetime AS kept_dropoff
FROM (SELECT origin, count(DISTINCT id) AS cluster_size, min(id) AS earliest FROM reached GROUP BY origin)
JOIN records AS member ON member.id = origin
JOIN records AS kept ON kept.id = earliest
