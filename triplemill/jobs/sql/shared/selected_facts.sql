-- uses: filtered, rules
SELECT list_name, subject, predicate, object, entity, kind, coalesce(lang = 'en', true) AS english
FROM filtered
JOIN (
    SELECT DISTINCT list_name, p FROM (SELECT DISTINCT p FROM filtered) JOIN rules ON starts_with(p, '<' || rule)
) USING (p)
WHERE kind <> 'invalid'
