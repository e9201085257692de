-- The features of the scheduled flights.
-- uses: flight_features
SELECT * EXCLUDE (upcoming, delay_class_3) FROM flight_features WHERE upcoming
