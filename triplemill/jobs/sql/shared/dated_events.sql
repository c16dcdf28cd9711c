-- uses: filtered, rules, names
SELECT nullif(raw, '') AS date, nullif(subject, '') AS subject, nullif(predicate, '') AS predicate,
       nullif(name, '') AS subject_name
FROM filtered LEFT JOIN names ON id = subject
WHERE kind = 'literal' AND p IN (SELECT term FROM rules WHERE list_name = 'dates')
