SELECT date, subject, predicate, subject_name FROM event_facts WHERE date >= '1986-03' AND date < '1986-04'
