-- Each model's class rows and summary rows.
-- uses: class_scores, summary_scores
SELECT model_key, delay_class::VARCHAR AS row_name, precision_score, recall_score, f1_score, support
FROM class_scores WHERE support + guesses > 0
UNION ALL
SELECT model_key, 'accuracy', NULL, NULL, accuracy, scored_rows FROM summary_scores
UNION ALL
SELECT model_key, 'macro avg', COLUMNS('_macro$'), scored_rows FROM summary_scores
UNION ALL
SELECT model_key, 'weighted avg', COLUMNS('_weighted$'), scored_rows FROM summary_scores
