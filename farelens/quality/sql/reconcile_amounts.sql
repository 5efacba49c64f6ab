SELECT vendorid, payment_type, count(*) AS record_count, count(*) FILTER (gap IS DISTINCT FROM 0) AS mismatched,
       if(count(gap) = count(*), try_cast(sum(gap) AS BIGINT), NULL) AS net_gap_cents,
       if(count(gap) = count(*), try_cast(max(abs(gap)) AS BIGINT), NULL) AS max_gap_cents
FROM (
    SELECT vendorid, payment_type,
           [
               if(isfinite(charge), try_cast(round_even(charge * 100, 0) AS BIGINT), 0)
               FOR charge IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                              congestion_surcharge, airport_fee]
           ] AS charges,
           if(list_count(charges) = 8, round_even(total_amount * 100, 0)::HUGEINT - list_sum(charges), NULL) AS gap
    FROM valid_records
)
GROUP BY ALL
