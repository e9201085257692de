-- Each route's delays and its rank at its origin.
SELECT origin, dest, origin || '_' || dest AS route, count(*) AS flights,
    count(*) FILTER (dep_delay > 15) / flights AS late_share,
    count(*) FILTER (dep_delay > 60) AS severe_flights, median(dep_delay) AS median_dep_delay,
    (row_number() OVER (PARTITION BY origin ORDER BY severe_flights DESC, dest))::INTEGER
        AS rank_at_origin
FROM flight_history
WHERE cancelled = 0 AND diverted = 0 AND COLUMNS(['origin', 'dest', 'dep_delay']) IS NOT NULL
GROUP BY origin, dest
