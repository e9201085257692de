-- One row per number in the six measures.
-- uses: typed_records
UNPIVOT typed_records
ON dep_delay, arr_delay, taxi_out, taxi_in, air_time, elapsed_time INTO NAME column_name VALUE value
