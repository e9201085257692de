-- Each run's best model and leading feature.
-- uses: report_model_summary, permutation_importance_summary, top_impurity_features
SELECT run_id, report IS NOT NULL AS readable,
    (SELECT count(*) FROM report_model_summary WHERE run_id = runs.run_id)::INTEGER AS models,
    model_key AS best_model_key, model_name AS best_model_name, accuracy, f1_macro, f1_weighted,
    coalesce(shuffled.feature, split.feature) AS top_feature
FROM readable_reports AS runs
LEFT JOIN (FROM report_model_summary WHERE f1_rank = 1 AND f1_macro IS NOT NULL) USING (run_id)
LEFT JOIN (FROM permutation_importance_summary WHERE importance_rank = 1) AS shuffled USING (run_id)
LEFT JOIN (FROM top_impurity_features WHERE importance_rank = 1) AS split USING (run_id)
