-- What the metrics report holds for each model.
-- uses: summary_scores, class_scores, confusion_matrix
WITH matrix_rows AS (
    SELECT model_key, actual_class AS delay_class, list(flights ORDER BY predicted_class) AS counts
    FROM confusion_matrix GROUP BY ALL
), lists AS (
    SELECT model_key, list(counts ORDER BY delay_class) AS confusion_matrix,
        list(f1_score ORDER BY delay_class) AS class_f1,
        list(support ORDER BY delay_class) AS class_support
    FROM class_scores JOIN matrix_rows USING (model_key, delay_class) GROUP BY model_key
)
SELECT * EXCLUDE (model_name, segment, scored_rows, majority_accuracy, correct)
FROM summary_scores JOIN lists USING (model_key)
