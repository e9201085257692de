-- Three headline scores per reported model.
-- uses: report_model_summary
SELECT run_id, model_key, model_name, unnest(['Accuracy', 'Macro F1', 'Weighted F1']) AS metric,
    unnest([accuracy, f1_macro, f1_weighted]) AS score
FROM report_model_summary
