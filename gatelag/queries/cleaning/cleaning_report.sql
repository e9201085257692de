-- The cleaning report, line by line.
-- uses: row_counters, missing_value_causes, clean_flights, winsor_bounds
SELECT 'rows' AS section, name, value::DOUBLE AS value
FROM (
    UNPIVOT (SELECT *, 0 AS dropped_cancelled_rows, 0 AS dropped_diverted_rows FROM row_counters)
    ON COLUMNS(*)
)
UNION ALL
SELECT 'missing_before', column_name, null_values + markers FROM missing_value_causes
UNION ALL
SELECT 'missing_after', name, value
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE record_id)) FROM clean_flights)
    ON COLUMNS(*)
)
UNION ALL
SELECT 'winsor_lower', column_name, lower_bound FROM winsor_bounds
UNION ALL
SELECT 'winsor_upper', column_name, upper_bound FROM winsor_bounds
