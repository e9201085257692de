-- The models' summary scores and the best of them.
-- uses: summary_scores
SELECT * EXCLUDE (segment, correct),
    row_number() OVER (ORDER BY round(f1_macro, 9) DESC, model_key) = 1 AS is_best
FROM summary_scores
