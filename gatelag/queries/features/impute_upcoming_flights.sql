-- The scheduled flights' features with their gaps filled.
-- uses: numeric_feature_stats, category_vocabulary
WITH numbers AS (
    SELECT flight_id, list(coalesce(value, median_value) ORDER BY feature_no) AS n,
        count(median_value) FILTER (value IS NULL) AS filled
    FROM numeric_cells LEFT JOIN numeric_feature_stats USING (feature_no)
    WHERE upcoming GROUP BY flight_id
), categories AS (
    SELECT flight_id, list(coalesce(cells.category, modes.category) ORDER BY feature_no) AS c,
        count(modes.category) FILTER (cells.category IS NULL) AS filled
    FROM category_cells AS cells
    LEFT JOIN (SELECT * FROM category_vocabulary WHERE is_mode) AS modes USING (feature)
    WHERE upcoming GROUP BY flight_id
)
SELECT flight_id, n[1] AS crs_dep_time_min, n[2] AS crs_arr_time_min, n[3] AS crs_elapsed_time,
    n[4] AS distance, n[5] AS sched_block_mins, n[6] AS year, n[7] AS month, n[8] AS day,
    n[9] AS day_of_week, n[10] AS week_of_year, n[11] AS is_weekend, n[12] AS dep_hour,
    n[13] AS arr_hour, n[14] AS is_morning_peak, n[15] AS is_evening_peak, n[16] AS is_red_eye,
    c[1] AS airline, c[2] AS airline_code, c[3] AS origin, c[4] AS dest, c[5] AS origin_state,
    c[6] AS dest_state, c[7] AS dep_time_bucket, c[8] AS season, c[9] AS distance_band,
    (numbers.filled + categories.filled)::INTEGER AS filled_count
FROM numbers JOIN categories USING (flight_id)
