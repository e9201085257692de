-- The reported scores per class.
-- uses: reported_models
WITH classes AS (
    SELECT *, model -> 'classification_report' -> delay_class::VARCHAR AS scores
    FROM (SELECT *, unnest(range(3)) AS delay_class FROM reported_models)
)
SELECT run_id, model_key, model_name, delay_class,
    ['<=15 min', '16-60 min', '>60 min'][delay_class + 1] AS class_label,
    try_cast(scores ->> 'precision' AS DOUBLE) AS precision_score,
    try_cast(scores ->> 'recall' AS DOUBLE) AS recall_score,
    try_cast(scores ->> 'f1-score' AS DOUBLE) AS f1_score,
    try_cast(scores ->> 'support' AS BIGINT) AS support
FROM classes
WHERE json_type(scores) = 'OBJECT'
