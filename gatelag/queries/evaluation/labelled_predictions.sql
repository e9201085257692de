-- Every stored prediction with names, labels and confidence.
SELECT *,
    CASE model_key WHEN 'logistic_regression' THEN 'Logistic Regression'
        WHEN 'random_forest' THEN 'Random Forest' ELSE model_key END AS model_name,
    CASE COLUMNS('^(actual|predicted)_class$')
        WHEN 0 THEN '<=15 min' WHEN 1 THEN '16-60 min' WHEN 2 THEN '>60 min' END AS "\1_label",
    if(actual_class = predicted_class, 'correct', 'incorrect') AS outcome,
    greatest(prob_class_0, prob_class_1, prob_class_2) AS prediction_confidence
FROM scored_flights
