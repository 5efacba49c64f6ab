WITH RECURSIVE legs AS MATERIALIZED (
    SELECT pulocationid AS from_locationid, dolocationid AS to_locationid,
           floor(quantile_disc(trip_seconds, 0.5))::BIGINT AS direct_seconds
    FROM valid_records
    WHERE pulocationid <> dolocationid
    GROUP BY ALL
    HAVING count(*) >= 3
), chains (from_locationid, to_locationid, best) USING KEY (from_locationid, to_locationid) AS (
    SELECT from_locationid, to_locationid, [direct_seconds, 1] FROM legs
    UNION ALL
    SELECT longer.*
    FROM (
        SELECT chains.from_locationid, legs.to_locationid, min([best[1] + direct_seconds, best[2] + 1]) AS best
        FROM chains JOIN legs ON legs.from_locationid = chains.to_locationid
        WHERE chains.from_locationid <> legs.to_locationid
        GROUP BY ALL
    ) AS longer
    LEFT JOIN recurring.chains AS known USING (from_locationid, to_locationid)
    WHERE known.best IS NULL OR longer.best < known.best
)
SELECT from_locationid, to_locationid, best[1] AS best_seconds, best[2]::INT AS leg_count, direct_seconds
FROM chains LEFT JOIN legs USING (from_locationid, to_locationid)
