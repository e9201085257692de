-- The forest's predictions, numbered within right and wrong.
-- uses: labelled_predictions
SELECT outcome,
    row_number() OVER (
        PARTITION BY outcome ORDER BY prediction_confidence DESC NULLS LAST, flight_id
    ) AS list_position,
    flight_id, airline, origin, dest, crs_dep_time_min // 60 AS departure_hour,
    month(fl_date) AS flight_month, actual_label, predicted_label,
    prob_class_0, prob_class_1, prob_class_2, prediction_confidence AS confidence
FROM (SELECT DISTINCT * FROM labelled_predictions)
WHERE model_key = 'random_forest' AND actual_class IS NOT NULL AND predicted_class IS NOT NULL
