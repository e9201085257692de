-- The flights of the history that training can use.
SELECT * FROM flight_history
WHERE cancelled = 0 AND diverted = 0 AND COLUMNS([
    'dep_delay', 'airline', 'origin', 'dest', 'crs_dep_time_min', 'crs_arr_time_min',
    'crs_elapsed_time', 'distance', 'sched_block_mins'
]) IS NOT NULL
