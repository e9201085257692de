-- Every record with its text trimmed and its dates, numbers and flags read.
-- uses: source_records, missing_spellings
WITH with_spellings AS (
    SELECT *,
        (SELECT list(spelling) FROM missing_spellings WHERE kind = 'marker') AS markers,
        (SELECT list(spelling) FROM missing_spellings WHERE kind = 'placeholder') AS placeholders
    FROM source_records
), texts AS (
    SELECT
        COLUMNS('^(record_id|loaded_at|file_name|line_no)$'),
        list_value(COLUMNS(lambda name: name NOT IN (
            'record_id', 'loaded_at', 'file_name', 'line_no', 'markers', 'placeholders'
        )))
            .list_filter(lambda text: NOT list_contains(markers, text))
            .list_transform(
                lambda text: regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
            )
            .list_filter(lambda text: NOT list_contains(placeholders, text))
            .list_extract(1) AS "\0"
    FROM with_spellings
), numbers AS (
    SELECT
        COLUMNS('^(record_id|loaded_at|file_name|line_no|airline|origin|dest|cancellation)'),
        CASE WHEN regexp_full_match(fl_date, '\d{4}-\d\d-\d\d') AND fl_date >= '0001'
            THEN try_cast(fl_date AS DATE) END AS fl_date,
        nullif(nullif(try_cast(regexp_extract(
            COLUMNS('.*(dot_code|number|time|delay|taxi|wheels|distance|cancelled|diverted).*'),
            '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
        ) AS DOUBLE), 'inf'), '-inf') AS "\0"
    FROM texts
)
SELECT * REPLACE (
    coalesce(try_cast(trunc(cancelled) AS BIGINT), 0) AS cancelled,
    coalesce(try_cast(trunc(diverted) AS BIGINT), 0) AS diverted
)
FROM numbers
