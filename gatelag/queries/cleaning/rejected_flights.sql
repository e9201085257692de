-- The invalid records with their original text.
-- uses: judged_records
SELECT record_id, reason, fl_date, airline_code, fl_number, origin, dest,
    crs_dep_time, crs_arr_time, dep_time, arr_time, cancelled, diverted
FROM flights_raw
JOIN (SELECT record_id, reason FROM judged_records WHERE reason IS NOT NULL) USING (record_id)
