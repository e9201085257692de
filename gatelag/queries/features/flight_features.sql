-- The 25 features and the delay class.
-- uses: flights_to_describe
SELECT
    upcoming, COLUMNS('^(flight|record)_id$'),
    airline, airline_code, origin, dest, origin_state, dest_state,
    crs_dep_time_min, crs_arr_time_min, crs_elapsed_time, distance, sched_block_mins,
    year(fl_date) AS year, month(fl_date) AS month, day(fl_date) AS day,
    isodow(fl_date) - 1 AS day_of_week, week(fl_date) AS week_of_year,
    if(isodow(fl_date) >= 6, 1, 0)::BIGINT AS is_weekend,
    crs_dep_time_min // 60 AS dep_hour, crs_arr_time_min // 60 AS arr_hour,
    CASE WHEN dep_hour BETWEEN 5 AND 8 THEN 'Early Morning'
        WHEN dep_hour BETWEEN 9 AND 11 THEN 'Morning'
        WHEN dep_hour BETWEEN 12 AND 16 THEN 'Afternoon'
        WHEN dep_hour BETWEEN 17 AND 20 THEN 'Evening'
        WHEN dep_hour NOT BETWEEN 5 AND 20 THEN 'Night' END AS dep_time_bucket,
    ['Winter', 'Spring', 'Summer', 'Fall'][quarter(fl_date + INTERVAL 1 MONTH)] AS season,
    if(dep_hour BETWEEN 6 AND 8, 1, 0)::BIGINT AS is_morning_peak,
    if(dep_hour BETWEEN 17 AND 20, 1, 0)::BIGINT AS is_evening_peak,
    if(dep_hour NOT BETWEEN 5 AND 21, 1, 0)::BIGINT AS is_red_eye,
    CASE WHEN distance < 500 THEN 'Short Haul' WHEN distance < 1500 THEN 'Medium Haul'
        WHEN distance >= 1500 THEN 'Long Haul' END AS distance_band,
    CASE WHEN dep_delay <= 15 THEN 0 WHEN dep_delay <= 60 THEN 1 ELSE 2 END::BIGINT AS delay_class_3
FROM flights_to_describe
