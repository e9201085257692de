-- The cleaned raw records that training can use.
-- uses: clean_flights
SELECT *, false AS upcoming FROM clean_flights
WHERE cancelled = 0 AND diverted = 0 AND COLUMNS([
    'fl_date', 'dep_delay', 'airline', 'origin', 'dest', 'crs_dep_time_min', 'crs_arr_time_min',
    'crs_elapsed_time', 'distance'
]) IS NOT NULL
