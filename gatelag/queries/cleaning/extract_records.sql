-- The typed extract written out as text, so that the same rules can read it.
SELECT record_id, COLUMNS(* EXCLUDE record_id)::VARCHAR FROM flights_extract
