SELECT run_id, side, line_no, nullif(fields[1], '') AS year_week,
       numbers[2] AS min_trip_time, numbers[3] AS max_trip_time, numbers[4] AS mean_trip_time,
       numbers[5] AS min_trip_distance, numbers[6] AS max_trip_distance, numbers[7] AS mean_trip_distance,
       numbers[8] AS min_trip_amount, numbers[9] AS max_trip_amount, numbers[10] AS mean_trip_amount,
       try_cast(fields[11] AS BIGINT) AS total_services, numbers[12] AS percentage_variation
FROM saved_lines
WHERE header_ok AND NOT is_first
  AND regexp_full_match(line_text, replace('[^|]*(\|N?){9}\|\d{0,18}\|N?', 'N', '(-?\d+(\.\d+)?([eE][+-]?\d+)?)'))
