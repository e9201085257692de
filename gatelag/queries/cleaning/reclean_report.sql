-- The cleaning report of the extract, line by line. Its NaN is written out as a marker.
-- uses: reclean_flights, row_counters
SELECT 'rows' AS section, name, value::DOUBLE AS value
FROM (
    UNPIVOT (SELECT *, 0 AS dropped_cancelled_rows, 0 AS dropped_diverted_rows FROM row_counters)
    ON COLUMNS(*)
)
UNION ALL
SELECT 'missing_before', name, value
FROM (
    UNPIVOT (
        SELECT count(CASE WHEN list_contains(
            (SELECT list(spelling) FROM missing_spellings WHERE kind = 'marker'),
            coalesce(COLUMNS(* EXCLUDE record_id), '')
        ) THEN 1 END) AS "\0"
        FROM source_records
    ) ON COLUMNS(*)
)
UNION ALL
SELECT 'missing_after', name, value
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE record_id)) FROM reclean_flights)
    ON COLUMNS(*)
)
UNION ALL
SELECT 'winsor_lower', column_name, lower_bound FROM winsor_bounds
UNION ALL
SELECT 'winsor_upper', column_name, upper_bound FROM winsor_bounds
