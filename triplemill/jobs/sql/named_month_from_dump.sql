-- uses: dated_events
SELECT * FROM dated_events WHERE date >= '1986-03' AND date < '1986-04' AND subject_name IS NOT NULL
