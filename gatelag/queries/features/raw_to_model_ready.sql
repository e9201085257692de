-- The training table of the raw records.
-- uses: complete_records as flights_to_describe, build_model_ready
SELECT * FROM build_model_ready
