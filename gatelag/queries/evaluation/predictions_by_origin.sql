-- The counted predictions with their departure airport as the segment.
-- uses: counted_predictions
SELECT *, origin AS segment FROM counted_predictions
