-- The counted predictions, all in one segment unless a query supplies others.
-- uses: counted_predictions
SELECT *, 'all' AS segment FROM counted_predictions
