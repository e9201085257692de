-- The counters of the cleaning report.
-- uses: cleaning_report
SELECT section, name, value::BIGINT AS total FROM cleaning_report WHERE section NOT LIKE 'winsor%'
