-- The stream ends with the same rows as the batch job.
-- uses: clean_flights
SELECT * FROM clean_flights
