-- Each file's header against the source columns, and its lines by kind.
-- uses: split_lines
WITH source AS (
    SELECT list(column_name) AS expected
    FROM (DESCRIBE SELECT * EXCLUDE (record_id, loaded_at) FROM flights_raw)
), files AS (
    SELECT file_name, names, (SELECT expected FROM source) AS expected,
        count(*) FILTER (is_record AND ok) AS ok_records,
        count(*) FILTER (is_record AND NOT ok) AS malformed_records,
        count(*) FILTER (is_record AND len(fields) < len(names)) AS short_records,
        count(*) FILTER (blank) AS blank_lines
    FROM split_lines GROUP BY file_name, names
)
SELECT file_name, len(names)::INTEGER AS header_fields,
    list_sort([name FOR name IN expected IF name NOT IN names]) AS missing_columns,
    list_sort(list_distinct([name FOR name IN names IF name NOT IN expected])) AS unknown_columns,
    ok_records, malformed_records, short_records, blank_lines
FROM files
