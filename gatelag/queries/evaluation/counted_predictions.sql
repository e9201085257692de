-- The predictions with two known classes.
-- uses: labelled_predictions
SELECT * FROM labelled_predictions WHERE actual_label IS NOT NULL AND predicted_label IS NOT NULL
