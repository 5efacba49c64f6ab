WITH pieces AS (
    SELECT hour_start, greatest(tpep_pickup_datetime, hour_start) AS since,
           least(tpep_dropoff_datetime, hour_start + INTERVAL 1 HOUR) AS until
    FROM (
        SELECT *, unnest(range(date_trunc('hour', tpep_pickup_datetime), tpep_dropoff_datetime,
                               INTERVAL 1 HOUR)) AS hour_start
        FROM clean
    )
), levels AS (
    SELECT hour_start, sum(change) OVER (PARTITION BY hour_start ORDER BY moment) AS under_way
    FROM (SELECT hour_start, unnest([since, until]) AS moment, unnest([1, -1]) AS change FROM pieces)
)
SELECT hour_start, count(*) AS active_trips, peak_trips,
       sum(epoch_us(until) - epoch_us(since)) / 1e6 AS occupied_seconds
FROM pieces
JOIN (SELECT hour_start, max(under_way)::BIGINT AS peak_trips FROM levels GROUP BY ALL) USING (hour_start)
GROUP BY ALL
