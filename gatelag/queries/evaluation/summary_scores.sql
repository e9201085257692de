-- Accuracy and the averaged scores per model and segment.
-- uses: class_scores
SELECT model_key, model_name, segment, sum(support)::BIGINT AS scored_rows,
    sum(hits) / scored_rows AS accuracy,
    avg(COLUMNS('(.*)_score$')) AS "\1_macro",
    sum(COLUMNS('(.*)_score$') * support) / sum(support) AS "\1_weighted",
    max(support) / scored_rows AS majority_accuracy,
    sum(hits)::BIGINT AS correct
FROM class_scores
WHERE support + guesses > 0
GROUP BY model_key, model_name, segment
