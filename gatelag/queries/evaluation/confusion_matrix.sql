-- Nine cells per model.
-- uses: counted_predictions
WITH cells AS (
    SELECT model_key, cell // 3 AS actual_class, cell % 3 AS predicted_class
    FROM (SELECT DISTINCT model_key, unnest(range(9)) AS cell FROM counted_predictions)
)
SELECT model_key, actual_class, predicted_class, count(flight_id) AS flights,
    flights / greatest(1, sum(flights) OVER (PARTITION BY model_key, actual_class))
        AS share_of_actual
FROM cells LEFT JOIN counted_predictions USING (model_key, actual_class, predicted_class)
GROUP BY model_key, actual_class, predicted_class
