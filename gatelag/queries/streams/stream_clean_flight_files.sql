-- The stream of files ends with the same rows as the batch job.
-- uses: clean_flight_files
SELECT * FROM clean_flight_files
