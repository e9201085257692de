-- Each airline's delay minutes by cause.
WITH causes AS (
    SELECT airline, coalesce(COLUMNS('^delay_due_(.*)'), 0) AS "\1"
    FROM flight_history WHERE cancelled = 0 AND diverted = 0 AND airline IS NOT NULL
)
SELECT airline, name AS cause, sum(value) AS minutes,
    count(*) FILTER (value > 0) AS flights_affected,
    sum(value) / nullif(sum(sum(value)) OVER (PARTITION BY airline), 0) AS share_of_minutes
FROM (UNPIVOT causes ON COLUMNS(* EXCLUDE airline))
GROUP BY airline, name
