SELECT ratecodeid, rate_category FROM raw_rows
