-- uses: parsed_events
SELECT *, year - lag(year) OVER (PARTITION BY subject ORDER BY seq) AS years_since_previous
FROM (
    SELECT row_number() OVER (ORDER BY year, month NULLS FIRST, day NULLS FIRST, date, subject, predicate) AS seq, *
    FROM (SELECT DISTINCT * EXCLUDE (valid) FROM parsed_events WHERE valid AND subject IS NOT NULL)
)
