-- Each run's twenty leading encoded features with readable names.
SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY score DESC, feature))::INTEGER
        AS importance_rank,
    feature,
    feature.replace('num__', '').replace('cat__', '')
        .replace('CRS_DEP_TIME_MIN', 'Scheduled Departure Time')
        .replace('CRS_ARR_TIME_MIN', 'Scheduled Arrival Time')
        .replace('CRS_ELAPSED_TIME', 'Scheduled Elapsed Time')
        .replace('SCHED_BLOCK_MINS', 'Scheduled Block Time')
        .replace('DISTANCE', 'Distance')
        .replace('dep_hour', 'Departure Hour').replace('arr_hour', 'Arrival Hour')
        .replace('day_of_week', 'Day of Week').replace('is_weekend', 'Weekend Flag')
        .replace('month', 'Month').replace('day', 'Day').replace('year', 'Year')
        .regexp_replace('dep_time_bucket_(Early Morning|Evening)', 'Departure Time: \1', 'g')
        .regexp_replace('season_(Summer|Fall|Winter|Spring)', 'Season: \1', 'g')
        .replace('_', ' ') AS clean_feature,
    score AS importance
FROM (SELECT DISTINCT * FROM feature_scores)
WHERE kind = 'impurity' AND repeat_no = 1 AND score IS NOT NULL
QUALIFY importance_rank <= 20
