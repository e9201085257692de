-- All valid records, clipped to the bounds of those loaded before 2023.
-- uses: base_numbers as measure_numbers, clean_flights
SELECT record_id, appended, fl_date, dep_delay_clean, arr_delay_clean, taxi_out_clean,
    taxi_in_clean, air_time_clean, elapsed_time_clean
FROM clean_flights
JOIN (SELECT record_id, loaded_at >= '2023-01-01' AS appended FROM flights_raw) USING (record_id)
