-- The rows of every complete three-by-three matrix.
-- uses: reported_models
WITH matrices AS (
    SELECT run_id, model_key, try_cast(model -> 'confusion_matrix' AS BIGINT[][]) AS matrix
    FROM reported_models
)
SELECT run_id, model_key, unnest(range(3)) AS actual_class,
    unnest(['<=15 min', '16-60 min', '>60 min']) AS actual_label,
    unnest(matrix)[1] AS predicted_0, unnest(matrix)[2] AS predicted_1,
    unnest(matrix)[3] AS predicted_2
FROM matrices
WHERE [len(counts) FOR counts IN matrix] = [3, 3, 3] AND list_count(flatten(matrix)) = 9
