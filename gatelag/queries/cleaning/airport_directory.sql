-- Each airport's commonest spelling and its traffic.
-- uses: clean_flights
WITH mentions AS (
    SELECT origin AS airport, origin_city_name AS city_name, origin_state AS state, true AS leaves
    FROM clean_flights
    UNION ALL
    SELECT dest, dest_city_name, dest_state, false FROM clean_flights
), traffic AS (
    SELECT airport, count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
    FROM mentions WHERE airport IS NOT NULL GROUP BY airport
), commonest AS (
    SELECT airport, city_name, state, count(*) OVER (PARTITION BY airport) AS spellings
    FROM mentions WHERE city_name IS NOT NULL GROUP BY airport, city_name, state
    QUALIFY row_number() OVER (
        PARTITION BY airport ORDER BY count(*) DESC, city_name, state NULLS LAST
    ) = 1
)
SELECT airport, city_name, state, departures, arrivals, coalesce(spellings, 0) AS spellings
FROM traffic LEFT JOIN commonest USING (airport)
