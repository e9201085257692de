-- The row counters of a cleaning run.
-- uses: judged_records
SELECT
    count(*) AS input_rows,
    count(*) FILTER (reason IS NULL) AS output_rows,
    count(*) FILTER (reason = 'sched_block') AS invalid_sched_block_rows_removed,
    count(*) FILTER (reason = 'actual_block') AS invalid_actual_block_rows_removed,
    coalesce(sum(cancelled), 0)::BIGINT AS cancelled_rows,
    coalesce(sum(diverted), 0)::BIGINT AS diverted_rows
FROM judged_records
