-- What clipping does to each measure.
-- uses: clipped_values
SELECT column_name, count(value) AS n,
    count(*) FILTER (clipped > value) AS raised, count(*) FILTER (clipped < value) AS lowered,
    avg(value) AS mean_before, avg(clipped) AS mean_after,
    max(value) AS max_before, max(clipped) AS max_after
FROM unnest(
    ['dep_delay', 'arr_delay', 'taxi_out', 'taxi_in', 'air_time', 'elapsed_time']
) AS measures (column_name)
LEFT JOIN clipped_values USING (column_name)
GROUP BY column_name
