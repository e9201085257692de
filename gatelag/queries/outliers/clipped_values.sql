-- Each value of a valid record's measures, before and after clipping.
-- uses: valid_records, winsor_bounds
SELECT column_name, value, greatest(lower_bound, least(upper_bound, value)) AS clipped
FROM (
    UNPIVOT valid_records ON dep_delay, arr_delay, taxi_out, taxi_in, air_time, elapsed_time
    INTO NAME column_name VALUE value
)
JOIN winsor_bounds USING (column_name)
