-- Every category with its count and slot.
-- uses: category_cells
SELECT feature, category, count(*) AS flights,
    row_number() OVER (PARTITION BY feature ORDER BY flights DESC, category) = 1 AS is_mode,
    (15 + row_number() OVER (ORDER BY feature_no, category))::INTEGER AS slot
FROM category_cells
WHERE NOT upcoming AND category IS NOT NULL
GROUP BY feature_no, feature, category
