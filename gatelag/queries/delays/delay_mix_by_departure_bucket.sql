-- Delay classes per part of the day.
-- uses: raw_to_model_ready
SELECT dep_time_bucket, delay_class_3,
    ['<=15 min', '16-60 min', '>60 min'][delay_class_3 + 1] AS class_label,
    count(*) AS flights, flights / sum(flights) OVER (PARTITION BY dep_time_bucket) AS share
FROM raw_to_model_ready
GROUP BY dep_time_bucket, delay_class_3
