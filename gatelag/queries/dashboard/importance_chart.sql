-- Each run's fifteen leading features, by impurity only if it has no permutation scores.
-- uses: permutation_importance_summary, top_impurity_features
SELECT run_id, 'permutation' AS kind, importance_rank, feature, clean_feature,
    round(importance_mean, 9) AS importance
FROM permutation_importance_summary WHERE importance_rank <= 15
UNION ALL
SELECT run_id, 'impurity', importance_rank, feature, clean_feature, importance
FROM top_impurity_features
WHERE importance_rank <= 15 AND run_id NOT IN (SELECT run_id FROM permutation_importance_summary)
