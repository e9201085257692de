-- Each model's scores per flight month.
-- uses: predictions_by_month as segmented_predictions, summary_scores
SELECT model_key, segment AS flight_month, scored_rows, correct, accuracy, f1_macro, f1_weighted
FROM summary_scores
