-- Each raw value counted by the first reason for which typing loses it.
-- uses: missing_spellings
WITH cells AS (
    SELECT column_name, value,
        regexp_replace(value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text,
        try_cast(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number
    FROM (SELECT * EXCLUDE (record_id, loaded_at) FROM flights_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), fates AS (
    SELECT column_name, CASE
        WHEN value IS NULL THEN 'null'
        WHEN value IN (SELECT spelling FROM missing_spellings WHERE kind = 'marker') THEN 'marker'
        WHEN text IN (SELECT spelling FROM missing_spellings WHERE kind = 'placeholder')
            THEN 'placeholder'
        WHEN regexp_matches(column_name, '^(airline|origin|dest|cancellation)') THEN 'usable'
        WHEN column_name = 'fl_date'
            THEN if(try_cast(text AS DATE)::VARCHAR = text AND len(text) = 10, 'usable', 'unreadable')
        WHEN number IS NULL OR isinf(number) THEN 'unreadable'
        WHEN regexp_matches(column_name, '(dep|arr)_time|wheels')
            AND NOT (round_even(number, 0) BETWEEN 0 AND 2400 AND round_even(number, 0) % 100 < 60)
            THEN 'clock'
        ELSE 'usable'
    END AS fate
    FROM cells
)
SELECT
    column_name,
    count(*) FILTER (fate = 'null') AS null_values,
    count(*) FILTER (fate = 'marker') AS markers,
    count(*) FILTER (fate = 'placeholder') AS placeholders,
    count(*) FILTER (fate = 'unreadable') AS unreadable,
    count(*) FILTER (fate = 'clock') AS bad_clocks,
    count(*) FILTER (fate = 'usable') AS usable
FROM (DESCRIBE SELECT * EXCLUDE (record_id, loaded_at) FROM flights_raw)
LEFT JOIN fates USING (column_name)
GROUP BY column_name
