WITH counted AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
           abs(total_amount) AS amount, total_amount < 0 AS is_reversal, count(*) AS records
    FROM (SELECT DISTINCT * EXCLUDE (source_month) FROM raw_rows)
    GROUP BY ALL
)
SELECT reversal.* EXCLUDE (is_reversal, records), reversal.records AS reversals,
       coalesce(charge.records, 0) AS charges, least(reversals, charges) AS cancelled,
       reversals - cancelled AS unmatched
FROM (FROM counted WHERE is_reversal) AS reversal
LEFT JOIN (FROM counted WHERE NOT is_reversal) AS charge
    USING (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, amount)
