-- Each delay class's size and balancing weight.
-- uses: build_model_ready
SELECT delay_class_3, count(*) AS flights, flights / sum(flights) OVER () AS share,
    sum(flights) OVER () / flights / count(*) OVER () AS class_weight
FROM build_model_ready
GROUP BY delay_class_3
