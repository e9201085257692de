-- The counted predictions, each once, with their flight month as the segment.
-- uses: counted_predictions
SELECT DISTINCT *, date_trunc('month', fl_date)::DATE AS segment
FROM counted_predictions WHERE fl_date IS NOT NULL
