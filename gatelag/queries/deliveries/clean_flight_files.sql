-- The delivered records, cleaned together.
-- uses: file_records as source_records, clean_flights
SELECT * FROM clean_flights
