-- Every typed record with its clock minutes, and the reason why it is invalid, if it is.
-- uses: typed_records
WITH whole AS (
    SELECT *, try_cast(round_even(
        COLUMNS('^((?:crs_)?(?:dep|arr)_time|wheels_off|wheels_on)$'), 0
    ) AS BIGINT) AS "\1_hhmm"
    FROM typed_records
), clocks AS (
    SELECT *, CASE
        WHEN COLUMNS('(.*)_hhmm') = 2400 THEN 0
        WHEN COLUMNS('(.*)_hhmm') BETWEEN 0 AND 2359 AND COLUMNS('(.*)_hhmm') % 100 <= 59
            THEN COLUMNS('(.*)_hhmm') - 40 * (COLUMNS('(.*)_hhmm') // 100)
    END AS "\1_min"
    FROM whole
)
SELECT *, cancelled = 0 AND diverted = 0 AS operated, CASE
    WHEN fl_date IS NULL THEN NULL
    WHEN crs_dep_time_min = crs_arr_time_min THEN 'sched_block'
    WHEN operated AND dep_time_min = arr_time_min THEN 'actual_block'
END AS reason
FROM clocks
