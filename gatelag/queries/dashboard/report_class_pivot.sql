-- Each run's two standard models side by side.
-- uses: report_per_class_metrics
SELECT run_id, metric, delay_class,
    max(score) FILTER (model_key = 'logistic_regression') AS logistic_regression,
    max(score) FILTER (model_key = 'random_forest') AS random_forest
FROM (
    UNPIVOT report_per_class_metrics
    ON precision_score AS 'precision', recall_score AS 'recall', f1_score AS 'f1-score'
    INTO NAME metric VALUE score
)
WHERE model_key IN ('logistic_regression', 'random_forest')
GROUP BY run_id, metric, delay_class
