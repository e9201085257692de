-- Role, nulls and distinct values of the training table's columns.
-- uses: build_model_ready
WITH described AS (
    SELECT {
        'is_text': typeof(first(COLUMNS(* EXCLUDE flight_id))) = 'VARCHAR',
        'row_count': count(*),
        'null_count': count(*) - count(COLUMNS(* EXCLUDE flight_id)),
        'distinct_count': count(DISTINCT COLUMNS(* EXCLUDE flight_id))
    } AS "\0"
    FROM build_model_ready
)
SELECT name AS column_name,
    CASE WHEN name = 'delay_class_3' THEN 'target' WHEN value.is_text THEN 'categorical'
        ELSE 'numeric' END AS column_role,
    value.row_count, value.null_count, value.distinct_count
FROM (UNPIVOT described ON COLUMNS(*))
