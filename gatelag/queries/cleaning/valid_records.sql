-- The valid records, with void values null and the blank causes of operated flights 0.
-- uses: judged_records
SELECT
    COLUMNS('^(record_id|loaded_at|file_name|line_no|fl_|airline|dot_|origin|dest|crs_|distance)'),
    cancelled, diverted, operated,
    CASE WHEN cancelled != 0 THEN cancellation_code END AS cancellation_code,
    CASE WHEN cancelled != 1
        THEN COLUMNS('^(dep_time|dep_delay|taxi_out|wheels_off)(_min)?$') END AS "\0",
    CASE WHEN cancelled != 1 AND (cancelled, diverted) != (0, 1)
        THEN COLUMNS('^(wheels_on|taxi_in|arr_time|arr_delay|elapsed_time|air_time)(_min)?$')
    END AS "\0",
    CASE WHEN operated THEN coalesce(COLUMNS('^delay_due_.*'), 0)
        WHEN cancelled != 1 AND (cancelled, diverted) != (0, 1) THEN COLUMNS('^delay_due_.*')
    END AS "\0"
FROM judged_records
WHERE reason IS NULL
