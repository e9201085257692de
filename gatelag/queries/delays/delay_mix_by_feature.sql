-- Delay classes per value of ten features.
-- uses: build_model_ready
SELECT feature, feature_value, count(*) AS flights,
    count(*) FILTER (delay_class_3 = '0') AS class_0,
    count(*) FILTER (delay_class_3 = '1') AS class_1,
    count(*) FILTER (delay_class_3 = '2') AS class_2,
    (class_1 + class_2) / flights AS late_share
FROM (SELECT COLUMNS(*)::VARCHAR FROM build_model_ready)
UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (
    year, month, day_of_week, is_weekend, season, dep_hour,
    is_morning_peak, is_evening_peak, is_red_eye, distance_band
))
GROUP BY feature, feature_value
