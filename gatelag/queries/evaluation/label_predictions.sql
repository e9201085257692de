-- Stored predictions as the dashboard shows them.
-- uses: labelled_predictions
SELECT flight_id, model_key, model_name, actual_class, predicted_class, actual_label,
    predicted_label, (outcome = 'correct')::BIGINT AS is_correct, prediction_confidence
FROM labelled_predictions
