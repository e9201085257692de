-- The training table.
-- uses: flight_features
SELECT * EXCLUDE upcoming FROM flight_features WHERE NOT upcoming
