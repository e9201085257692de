-- The reported models' main scores and ranks.
-- uses: reported_models
SELECT run_id, model_key, model_name,
    try_cast(model ->> 'accuracy' AS DOUBLE) AS accuracy,
    try_cast(model ->> 'f1_macro' AS DOUBLE) AS f1_macro,
    try_cast(model ->> 'f1_weighted' AS DOUBLE) AS f1_weighted,
    try_cast(model ->> 'precision_macro' AS DOUBLE) AS precision_macro,
    try_cast(model ->> 'recall_macro' AS DOUBLE) AS recall_macro,
    (row_number() OVER (PARTITION BY run_id ORDER BY f1_macro DESC NULLS LAST, model_key))::INTEGER
        AS f1_rank,
    try_cast(report ->> '$.dataset_shape[0]' AS BIGINT) AS dataset_rows
FROM reported_models
