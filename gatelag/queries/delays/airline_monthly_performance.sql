-- Each airline's outcomes per month.
SELECT airline, date_trunc('month', fl_date)::DATE AS flight_month, count(*) AS flights,
    count(*) FILTER (cancelled != 0) AS cancelled_flights,
    count(*) FILTER (cancelled = 0 AND diverted != 0) AS diverted_flights,
    count(*) FILTER (operated AND dep_delay <= 15) AS class_0,
    count(*) FILTER (operated AND dep_delay > 15 AND dep_delay <= 60) AS class_1,
    count(*) FILTER (operated AND dep_delay > 60) AS class_2,
    avg(dep_delay) FILTER (operated) AS mean_dep_delay,
    avg(arr_delay) FILTER (operated) AS mean_arr_delay
FROM (SELECT *, cancelled = 0 AND diverted = 0 AS operated FROM flight_history)
WHERE airline IS NOT NULL AND fl_date IS NOT NULL
GROUP BY airline, flight_month
