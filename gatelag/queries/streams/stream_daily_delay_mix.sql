-- Each airport's outcomes per day.
-- uses: valid_records
SELECT fl_date, origin, count(*) AS flights,
    count(*) FILTER (cancelled != 0) AS cancelled_flights,
    count(*) FILTER (cancelled = 0 AND diverted != 0) AS diverted_flights,
    count(*) FILTER (operated AND dep_delay <= 15) AS class_0,
    count(*) FILTER (operated AND dep_delay > 15 AND dep_delay <= 60) AS class_1,
    count(*) FILTER (operated AND dep_delay > 60) AS class_2
FROM valid_records
WHERE fl_date IS NOT NULL AND origin IS NOT NULL
GROUP BY fl_date, origin
