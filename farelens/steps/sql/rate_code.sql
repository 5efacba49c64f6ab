SELECT ratecodeid, try_cast(trunc(ratecodeid) AS INT) AS rate_code FROM raw_rows
