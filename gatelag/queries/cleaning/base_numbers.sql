-- The measures of the records that were loaded before 2023.
-- uses: typed_records
UNPIVOT (SELECT * FROM typed_records WHERE loaded_at < '2023-01-01')
ON dep_delay, arr_delay, taxi_out, taxi_in, air_time, elapsed_time INTO NAME column_name VALUE value
