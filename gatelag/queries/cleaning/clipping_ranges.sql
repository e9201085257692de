-- One row that maps each measure to its lower and upper bound.
-- uses: winsor_bounds
SELECT map(list(column_name), list(lower_bound)) AS low,
    map(list(column_name), list(upper_bound)) AS high
FROM winsor_bounds
