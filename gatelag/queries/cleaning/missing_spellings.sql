-- The spellings of a missing value: markers match untrimmed text, placeholders trimmed text.
SELECT 'marker' AS kind, unnest([
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
]) AS spelling
UNION ALL
SELECT 'placeholder', unnest(['', 'NA', 'N/A', 'NULL', 'NONE', 'UNKNOWN', 'nan', 'NaN', 'null'])
