-- Scheduled airlines, airports and states that no complete flight has.
-- uses: category_cells
SELECT feature, category, count(*) AS flights,
    flights / (SELECT count(*) FROM upcoming_flights) AS share
FROM category_cells
WHERE feature_no < 6 AND category IS NOT NULL
GROUP BY feature, category
HAVING bool_and(upcoming)
