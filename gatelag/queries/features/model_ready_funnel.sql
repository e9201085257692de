-- Flights by the first rule that keeps them out of the training table.
WITH outcomes AS (
    SELECT CASE WHEN cancelled != 0 THEN 'cancelled' WHEN diverted != 0 THEN 'diverted'
        WHEN dep_delay IS NULL THEN 'no_dep_delay' WHEN airline IS NULL THEN 'no_airline'
        WHEN origin IS NULL THEN 'no_origin' WHEN dest IS NULL THEN 'no_dest'
        WHEN crs_dep_time_min IS NULL THEN 'no_crs_dep_time_min'
        WHEN crs_arr_time_min IS NULL THEN 'no_crs_arr_time_min'
        WHEN crs_elapsed_time IS NULL THEN 'no_crs_elapsed_time'
        WHEN distance IS NULL THEN 'no_distance'
        WHEN sched_block_mins IS NULL THEN 'no_sched_block_mins' ELSE 'kept' END AS outcome,
        flight_id
    FROM flight_history
)
SELECT step_no::INTEGER AS step_no, outcome, count(flight_id) AS flights,
    (sum(flights) OVER () - sum(if(outcome = 'kept', 0, flights)) OVER (ORDER BY step_no))::BIGINT
        AS remaining
FROM unnest([
    'cancelled', 'diverted', 'no_dep_delay', 'no_airline', 'no_origin', 'no_dest',
    'no_crs_dep_time_min', 'no_crs_arr_time_min', 'no_crs_elapsed_time', 'no_distance',
    'no_sched_block_mins', 'kept'
]) WITH ORDINALITY AS steps (outcome, step_no)
LEFT JOIN outcomes USING (outcome)
GROUP BY step_no, outcome
