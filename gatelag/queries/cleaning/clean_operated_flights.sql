-- The counters of a cleaning run that drops cancelled and diverted flights.
-- uses: row_counters, valid_records
SELECT
    input_rows,
    (SELECT count(*) FROM valid_records WHERE operated) AS output_rows,
    invalid_sched_block_rows_removed,
    invalid_actual_block_rows_removed,
    cancelled_rows AS dropped_cancelled_rows,
    diverted_rows AS dropped_diverted_rows
FROM row_counters
