-- Each route's gaps between block time and published duration.
WITH gaps AS (
    SELECT origin, dest, sched_block_mins - crs_elapsed_time AS gap,
        count(*) OVER (PARTITION BY origin, dest, gap) AS alike
    FROM flight_history
    WHERE origin IS NOT NULL AND dest IS NOT NULL AND gap IS NOT NULL
), judged AS (
    SELECT *, first(gap) OVER (PARTITION BY origin, dest ORDER BY alike DESC, gap) AS usual_gap
    FROM gaps
)
SELECT origin, dest, count(*) AS flights, usual_gap,
    count(*) FILTER (gap != usual_gap) AS other_gap_flights,
    min(gap) AS min_gap, max(gap) AS max_gap
FROM judged
GROUP BY origin, dest, usual_gap
