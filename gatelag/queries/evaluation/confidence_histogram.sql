-- Twenty bins of confidence per model.
-- uses: counted_predictions
WITH binned AS (
    SELECT model_key, outcome, least(19, greatest(0, floor(20 * prediction_confidence))) AS bin_no
    FROM counted_predictions WHERE prediction_confidence IS NOT NULL
), bins AS (
    SELECT DISTINCT model_key, unnest(range(20))::INTEGER AS bin_no FROM binned
)
SELECT bins.*, bins.bin_no / 20 AS bin_start, count(outcome) AS predictions,
    count(*) FILTER (outcome = 'correct') AS correct, correct / nullif(predictions, 0) AS accuracy
FROM bins LEFT JOIN binned USING (model_key, bin_no)
GROUP BY bins.model_key, bins.bin_no
