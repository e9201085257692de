-- The scheduled flights as standardised numbers and one-hot slots.
-- uses: numeric_feature_stats, category_vocabulary
WITH numbers AS (
    SELECT flight_id, list(
        coalesce((coalesce(value, median_value) - mean_value) / if(std_value = 0, 1, std_value), 0)
        ORDER BY feature_no
    ) AS scaled
    FROM numeric_cells LEFT JOIN numeric_feature_stats USING (feature_no)
    WHERE upcoming GROUP BY flight_id
), filled AS (
    SELECT flight_id, feature, coalesce(cells.category, modes.category) AS category
    FROM category_cells AS cells
    JOIN (SELECT * FROM category_vocabulary WHERE is_mode) AS modes USING (feature)
    WHERE upcoming
), slots AS (
    SELECT flight_id, list(slot ORDER BY slot) AS hot
    FROM filled JOIN category_vocabulary USING (feature, category) GROUP BY flight_id
)
SELECT flight_id, scaled, coalesce(hot, []) AS hot_slots,
    (SELECT 16 + count(*) FROM category_vocabulary)::INTEGER AS width
FROM numbers LEFT JOIN slots USING (flight_id)
