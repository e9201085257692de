-- Each month's cancellations by code.
-- uses: valid_records
WITH dated AS (
    SELECT *, date_trunc('month', fl_date)::DATE AS flight_month,
        count(*) OVER (PARTITION BY flight_month) AS all_flights
    FROM valid_records WHERE fl_date IS NOT NULL
)
SELECT flight_month, cancellation_code, count(*) AS cancelled_flights,
    count(*) / sum(count(*)) OVER (PARTITION BY flight_month) AS share_of_cancelled,
    count(*) / all_flights AS share_of_flights
FROM dated
WHERE cancelled != 0
GROUP BY flight_month, cancellation_code, all_flights
