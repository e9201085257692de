-- Five right and five wrong predictions per model.
-- uses: counted_predictions
SELECT model_key, outcome,
    (row_number() OVER (
        PARTITION BY model_key, outcome ORDER BY prediction_confidence DESC, flight_id
    ))::INTEGER AS example_no,
    flight_id, airline, origin, dest, actual_class, predicted_class, prediction_confidence
FROM (SELECT DISTINCT * FROM counted_predictions WHERE prediction_confidence IS NOT NULL)
QUALIFY example_no <= 5
