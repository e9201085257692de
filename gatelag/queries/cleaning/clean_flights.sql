-- The cleaned flights table.
-- uses: placed_records, clipping_ranges
WITH titled AS (
    SELECT *, list_reduce(
        regexp_extract_all(COLUMNS('^(origin|dest)_city_name$'), '\pL+|\PL+'),
        lambda title, word: title || upper(word[1]) || lower(word[2:]), ''
    ) AS "\1_title",
    (SELECT low FROM clipping_ranges) AS low, (SELECT high FROM clipping_ranges) AS high
    FROM placed_records
)
SELECT
    COLUMNS('^(record_id|file_name|line_no)$'),
    fl_date, airline, airline_code, dot_code, fl_number, origin, dest, crs_dep_time, dep_time,
    dep_delay, taxi_out, wheels_off, wheels_on, taxi_in, crs_arr_time, arr_time, arr_delay,
    cancelled, cancellation_code, diverted, crs_elapsed_time, elapsed_time, air_time, distance,
    COLUMNS('^delay_due_'),
    origin_title AS origin_city_name, origin_state, dest_title AS dest_city_name, dest_state,
    crs_dep_time_min, dep_time_min, wheels_off_min, wheels_on_min, crs_arr_time_min, arr_time_min,
    fl_date + to_minutes(crs_dep_time_min) AS crs_dep_dt,
    fl_date + if(crs_arr_time_min < crs_dep_time_min, 1, 0) + to_minutes(crs_arr_time_min)
        AS crs_arr_dt,
    fl_date + to_minutes(dep_time_min) AS dep_dt,
    fl_date + if(arr_time_min < dep_time_min, 1, 0) + to_minutes(arr_time_min) AS arr_dt,
    date_diff('minute', crs_dep_dt, crs_arr_dt)::DOUBLE AS sched_block_mins,
    date_diff('minute', dep_dt, arr_dt)::DOUBLE AS actual_block_mins,
    CASE WHEN dep_delay + low['dep_delay'] IS NOT NULL
        THEN greatest(low['dep_delay'], least(high['dep_delay'], dep_delay))
    END AS dep_delay_clean,
    CASE WHEN arr_delay + low['arr_delay'] IS NOT NULL
        THEN greatest(low['arr_delay'], least(high['arr_delay'], arr_delay))
    END AS arr_delay_clean,
    CASE WHEN taxi_out + low['taxi_out'] IS NOT NULL
        THEN greatest(low['taxi_out'], least(high['taxi_out'], taxi_out))
    END AS taxi_out_clean,
    CASE WHEN taxi_in + low['taxi_in'] IS NOT NULL
        THEN greatest(low['taxi_in'], least(high['taxi_in'], taxi_in))
    END AS taxi_in_clean,
    CASE WHEN air_time + low['air_time'] IS NOT NULL
        THEN greatest(low['air_time'], least(high['air_time'], air_time))
    END AS air_time_clean,
    CASE WHEN elapsed_time + low['elapsed_time'] IS NOT NULL
        THEN greatest(low['elapsed_time'], least(high['elapsed_time'], elapsed_time))
    END AS elapsed_time_clean
FROM titled
