-- Each run's report, null unless it is one valid JSON object.
SELECT run_id, CASE WHEN json_type(try_cast(report_json AS JSON)) = 'OBJECT'
    THEN try_cast(report_json AS JSON) END AS report
FROM training_reports
