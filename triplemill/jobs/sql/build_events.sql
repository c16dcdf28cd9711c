-- uses: dated_events
SELECT * FROM dated_events
