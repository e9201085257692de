-- Every line with its unquoted fields, null if its quoting is broken, and its file's header names.
WITH lines AS (
    SELECT file_name, line_no,
        coalesce(regexp_full_match(line_text, '[\pZ\t-\r\x85]*'), true) AS blank,
        CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] END AS fields
    FROM flight_lines
), headers AS (
    SELECT file_name, line_no AS header_no, [lower(field) FOR field IN fields] AS header
    FROM lines WHERE NOT blank
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
)
SELECT lines.*, coalesce(header, []) AS names, NOT blank AND line_no > header_no AS is_record,
    coalesce(len(fields) <= len(names), false) AS ok
FROM lines LEFT JOIN headers USING (file_name)
