-- One row per flight and numeric feature.
-- uses: flight_features
SELECT upcoming, flight_id, unnest(range(16))::INTEGER AS feature_no,
    unnest([
        crs_dep_time_min, crs_arr_time_min, crs_elapsed_time, distance, sched_block_mins,
        year, month, day, day_of_week, week_of_year, is_weekend, dep_hour, arr_hour,
        is_morning_peak, is_evening_peak, is_red_eye
    ]) AS value
FROM flight_features
