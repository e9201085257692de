-- Each complete flight's route and both targets.
-- uses: complete_flights
WITH classed AS (
    SELECT *, CASE WHEN dep_delay <= 15 THEN 0 WHEN dep_delay <= 60 THEN 1
        WHEN dep_delay <= 180 THEN 2 ELSE 3 END::BIGINT AS delay_class_4
    FROM complete_flights
)
SELECT flight_id, origin || '_' || dest AS route, least(delay_class_4, 2) AS delay_class_3,
    delay_class_4
FROM classed
