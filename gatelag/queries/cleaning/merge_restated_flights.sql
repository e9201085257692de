-- The record loaded last for each flight.
-- uses: valid_records
SELECT record_id, loaded_at, fl_date, airline_code, fl_number, origin, dest,
    dep_delay, arr_delay, cancelled, diverted, count(*) OVER flight AS versions
FROM valid_records
WHERE COLUMNS(['fl_date', 'airline_code', 'fl_number', 'origin', 'dest']) IS NOT NULL
WINDOW flight AS (PARTITION BY fl_date, airline_code, fl_number, origin, dest)
QUALIFY row_number() OVER (flight ORDER BY loaded_at DESC, record_id DESC) = 1
