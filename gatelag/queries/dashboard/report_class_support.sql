-- Each run's reported class sizes.
-- uses: report_per_class_metrics
SELECT run_id, delay_class, support, count(*)::INTEGER AS models
FROM report_per_class_metrics
WHERE support IS NOT NULL
GROUP BY ALL
