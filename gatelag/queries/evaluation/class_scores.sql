-- Precision, recall and F1 per model, segment and class, whether the class occurs or not.
-- uses: segmented_predictions
SELECT model_key, model_name, segment, delay_class,
    count(*) FILTER (actual_class = delay_class) AS support,
    count(*) FILTER (predicted_class = delay_class) AS guesses,
    count(*) FILTER (actual_class = delay_class AND predicted_class = delay_class) AS hits,
    if(guesses = 0, 0, hits / guesses) AS precision_score,
    if(support = 0, 0, hits / support) AS recall_score,
    if(hits = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score
FROM (SELECT *, unnest(range(3)) AS delay_class FROM segmented_predictions)
GROUP BY model_key, model_name, segment, delay_class
