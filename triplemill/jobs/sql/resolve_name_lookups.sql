-- uses: facts
WITH mentions AS (
    SELECT subject, subject_name FROM facts UNION ALL SELECT subject, subject_name FROM event_facts
), known AS (
    SELECT DISTINCT subject, lower(trim(regexp_replace(subject_name, '[ \t\n\v\f\r_]+', ' ', 'g'), ' ')) AS folded,
           count(*) OVER (PARTITION BY subject) AS size
    FROM mentions WHERE subject IS NOT NULL
)
SELECT request_id, first(subject ORDER BY size DESC, subject) AS best_id, count(subject) AS candidates
FROM entity_lookups
LEFT JOIN known ON folded = nullif(lower(trim(regexp_replace(entity_name, '[ \t\n\v\f\r_]+', ' ', 'g'), ' ')), '')
WHERE entity_name IS NOT NULL GROUP BY request_id
