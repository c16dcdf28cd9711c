-- uses: filtered, rules, names, selected_facts, dated_events
SELECT 'names' AS pass_name,
       (SELECT count(*) FROM filtered WHERE p = '<http://rdf.graph.example/key/wiki.en_title>') AS scanned,
       (SELECT count(*) FROM names) AS kept,
       0::BIGINT AS truncated
UNION ALL
SELECT domain,
       (SELECT count(*) FROM filtered
        WHERE EXISTS (SELECT 1 FROM rules WHERE list_name = domain AND starts_with(p, '<' || rule))),
       (SELECT count(*) FROM selected_facts WHERE list_name = domain AND english),
       (SELECT count(*) FROM selected_facts
        WHERE list_name = domain AND english AND kind = 'literal' AND length(object) > 65536)
FROM (VALUES ('people'), ('locations')) domains(domain)
UNION ALL
SELECT 'events',
       (SELECT count(*) FROM filtered WHERE p IN (SELECT term FROM rules WHERE list_name = 'dates')),
       (SELECT count(*) FROM dated_events),
       0
