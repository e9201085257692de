-- Ranked permutation importances with readable names.
SELECT run_id, feature,
    coalesce(MAP {
        'CRS_DEP_TIME_MIN': 'Scheduled Departure Time',
        'CRS_ARR_TIME_MIN': 'Scheduled Arrival Time',
        'CRS_ELAPSED_TIME': 'Scheduled Elapsed Time',
        'SCHED_BLOCK_MINS': 'Scheduled Block Time',
        'FL_DATE': 'Flight Date',
        'ORIGIN': 'Origin Airport',
        'DEST': 'Destination Airport',
        'DEST_STATE': 'Destination State',
        'dep_hour': 'Departure Hour',
        'arr_hour': 'Arrival Hour',
        'day_of_week': 'Day of Week',
        'is_weekend': 'Weekend Flag',
        'dep_time_bucket': 'Departure Time Bucket'
    }[feature], list_reduce(
        regexp_extract_all(replace(feature, '_', ' '), '\pL+|\PL+'),
        lambda title, word: title || upper(word[1]) || lower(word[2:]), ''
    )) AS clean_feature,
    count(*)::INTEGER AS repeats, avg(score) AS importance_mean,
    stddev_pop(score) AS importance_std,
    (row_number() OVER (PARTITION BY run_id ORDER BY round(avg(score), 9) DESC, feature))::INTEGER
        AS importance_rank
FROM (SELECT DISTINCT * FROM feature_scores WHERE kind = 'permutation' AND score IS NOT NULL)
GROUP BY run_id, feature
