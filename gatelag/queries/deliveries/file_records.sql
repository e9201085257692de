-- The well-formed records of all delivered files.
-- uses: ingest_flight_csv
SELECT * EXCLUDE status FROM ingest_flight_csv WHERE status = 'ok'
