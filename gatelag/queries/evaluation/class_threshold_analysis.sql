-- Ranking quality per model and class. The ROC area comes from the positives' mean rank.
WITH chances AS (
    SELECT model_key, actual_class, unnest(range(3)) AS delay_class,
        unnest([prob_class_0, prob_class_1, prob_class_2]) AS chance
    FROM scored_flights WHERE actual_class IN (0, 1, 2)
), ranked AS (
    SELECT *, actual_class = delay_class AS positive,
        count(*) FILTER (actual_class = delay_class) OVER curve AS wanted,
        count(*) FILTER (actual_class = delay_class) OVER (curve ORDER BY chance DESC) AS found,
        count(*) OVER (curve ORDER BY chance DESC) AS flagged,
        (rank() OVER (curve ORDER BY chance) + count(*) OVER (curve ORDER BY chance)) / 2 AS place
    FROM chances WHERE chance IS NOT NULL
    WINDOW curve AS (PARTITION BY model_key, delay_class)
), summarised AS (
    SELECT model_key, delay_class, count(*) AS scored_rows, wanted AS positives,
        (avg(place) FILTER (positive) - (wanted + 1) / 2) / nullif(count(*) - wanted, 0) AS roc_auc,
        avg(found / flagged) FILTER (positive) AS average_precision,
        max([2 * found / (flagged + wanted), chance, found / flagged, found / greatest(wanted, 1)])
            FILTER (wanted > 0) AS best
    FROM ranked GROUP BY model_key, delay_class, wanted
)
SELECT * EXCLUDE best, best[2] AS best_threshold, best[3] AS best_precision,
    best[4] AS best_recall, best[1] AS best_f1
FROM summarised
