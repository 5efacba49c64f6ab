-- The scores are proportional to the expected visits of walks that start once in each zone and end at a jump.
WITH RECURSIVE routes AS MATERIALIZED (
    SELECT pulocationid, dolocationid, count(*) AS records,
           0.85 * count(*) / sum(count(*)) OVER (PARTITION BY pulocationid)::DOUBLE AS chance
    FROM valid_records
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY pulocationid, dolocationid
), traffic AS MATERIALIZED (
    SELECT locationid, sum(leaving)::BIGINT AS departures, sum(arriving)::BIGINT AS arrivals
    FROM (
        SELECT unnest([pulocationid, dolocationid]) AS locationid, unnest([records, 0]) AS leaving,
               unnest([0, records]) AS arriving
        FROM routes
    )
    GROUP BY locationid
), walk AS (
    SELECT 0 AS step, locationid, 1::DOUBLE AS visits FROM traffic
    UNION ALL
    SELECT step + 1, dolocationid, sum(visits * chance)
    FROM walk JOIN routes ON pulocationid = locationid
    WHERE step < 200
    GROUP BY step, dolocationid
)
SELECT locationid, departures, arrivals, sum(visits) / sum(sum(visits)) OVER () AS score
FROM traffic JOIN walk USING (locationid)
GROUP BY locationid, departures, arrivals
