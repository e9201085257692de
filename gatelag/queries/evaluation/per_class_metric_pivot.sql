-- The two standard models side by side.
-- uses: class_scores
WITH grid AS (
    SELECT ['precision', 'recall', 'f1-score'][cell // 3 + 1] AS metric, cell % 3 AS delay_class
    FROM range(9) AS cells (cell)
), scores AS (
    UNPIVOT class_scores
    ON precision_score AS 'precision', recall_score AS 'recall', f1_score AS 'f1-score'
    INTO NAME metric VALUE score
)
SELECT metric, delay_class,
    max(score) FILTER (model_key = 'logistic_regression') AS logistic_regression,
    max(score) FILTER (model_key = 'random_forest') AS random_forest
FROM grid LEFT JOIN scores USING (metric, delay_class)
GROUP BY metric, delay_class
