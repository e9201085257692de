-- The text records that the cleaning rules read, unless a query supplies others.
SELECT * FROM flights_raw
