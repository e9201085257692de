-- One row per run and entry of its metrics summary.
-- uses: readable_reports
SELECT run_id, report, entry.key AS model_key, entry.value AS model,
    CASE entry.key WHEN 'logistic_regression' THEN 'Logistic Regression'
        WHEN 'random_forest' THEN 'Random Forest' ELSE entry.key END AS model_name
FROM (
    SELECT *, unnest(map_entries(
        try_cast(report -> 'metrics_summary' AS MAP(VARCHAR, JSON))
    )) AS entry
    FROM readable_reports
)
