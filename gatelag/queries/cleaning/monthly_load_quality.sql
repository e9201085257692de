-- Cleaning outcomes per month of loading.
-- uses: judged_records
SELECT
    date_trunc('month', loaded_at)::DATE AS load_month,
    count(*) AS input_rows,
    count(*) FILTER (reason IS NULL) AS output_rows,
    count(*) FILTER (reason = 'sched_block') AS invalid_sched_block_rows_removed,
    count(*) FILTER (reason = 'actual_block') AS invalid_actual_block_rows_removed,
    sum(cancelled)::BIGINT AS cancelled_rows,
    sum(diverted)::BIGINT AS diverted_rows,
    count(*) FILTER (loaded_at::DATE > fl_date + 30) AS late_rows,
    (sum(output_rows) OVER (ORDER BY load_month))::BIGINT AS output_rows_so_far
FROM judged_records
GROUP BY load_month
