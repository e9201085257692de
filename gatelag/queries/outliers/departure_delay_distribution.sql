-- Departure delays per quarter of an hour.
-- uses: clipped_values
WITH delays AS (
    SELECT least(360, greatest(-30, ceil(COLUMNS(['value', 'clipped']) / 15) * 15))
    FROM clipped_values WHERE column_name = 'dep_delay'
), bins AS (
    SELECT bin_end::INTEGER AS bin_end,
        (SELECT count(*) FROM delays WHERE value = bin_end) AS flights,
        (SELECT count(*) FROM delays WHERE clipped = bin_end) AS clipped_flights
    FROM generate_series(-30, 360, 15) AS ends (bin_end)
)
SELECT *, sum(flights) OVER (ORDER BY bin_end) / nullif(sum(flights) OVER (), 0) AS cumulative_share
FROM bins
