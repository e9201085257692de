-- Median, and mean and spread after filling, of each numeric feature.
-- uses: numeric_features, numeric_cells
WITH cells AS (
    SELECT *, median(value) OVER (PARTITION BY feature_no) AS median_value
    FROM numeric_cells WHERE NOT upcoming
)
SELECT feature, feature_no, count(value) AS non_null, median_value,
    avg(coalesce(value, median_value)) AS mean_value,
    stddev_pop(coalesce(value, median_value)) AS std_value
FROM numeric_features LEFT JOIN cells USING (feature_no)
GROUP BY feature, feature_no, median_value
