-- The extract cleaned again. Its cities are split already.
-- uses: extract_records as source_records, valid_records as placed_records, clean_flights
SELECT * FROM clean_flights
