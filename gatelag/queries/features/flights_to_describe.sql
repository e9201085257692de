-- The flights that features are derived for: complete past ones and all scheduled ones.
-- uses: complete_flights
SELECT *, false AS upcoming FROM complete_flights
UNION ALL BY NAME
SELECT *, true AS upcoming FROM upcoming_flights
