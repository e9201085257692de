-- Each measure's quartiles and bounds.
-- uses: measure_numbers
SELECT column_name, count(*) AS n,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
    greatest(q1 - 3 * (q3 - q1), if(column_name LIKE '%delay', NULL, 0)) AS lower_bound,
    q3 + 3 * (q3 - q1) AS upper_bound
FROM measure_numbers
GROUP BY column_name
