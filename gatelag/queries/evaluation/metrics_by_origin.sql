-- Each model's scores per departure airport.
-- uses: predictions_by_origin as segmented_predictions, class_scores, summary_scores
SELECT whole.model_key, whole.segment AS origin, scored_rows, accuracy, f1_macro, f1_weighted,
    support AS severe_rows, recall_score AS severe_recall
FROM summary_scores AS whole
JOIN class_scores AS severe ON severe.delay_class = 2 AND severe.model_key = whole.model_key
    AND severe.segment IS NOT DISTINCT FROM whole.segment
