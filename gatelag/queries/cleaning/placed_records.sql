-- The valid records with each city split into a name, still in any case, and a state.
-- uses: valid_records
SELECT
    *,
    regexp_replace(COLUMNS('^(origin|dest)_city$'), '(?s)[\pZ\t-\r\x85]*,.*', '') AS "\1_city_name",
    CASE WHEN contains(COLUMNS('^(origin|dest)_city$'), ',')
        THEN upper(regexp_replace(COLUMNS('^(origin|dest)_city$'), '^[^,]*,[\pZ\t-\r\x85]*', ''))
    END AS "\1_state"
FROM valid_records
