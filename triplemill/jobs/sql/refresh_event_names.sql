-- uses: saved_names
SELECT date, subject, predicate, new_name AS subject_name, new_name IS DISTINCT FROM old_name AS changed
FROM (
    SELECT date, subject, predicate, subject_name AS old_name,
           if(id IS NULL, subject_name, nullif(name, '')) AS new_name
    FROM event_facts LEFT JOIN saved_names ON id = subject
)
