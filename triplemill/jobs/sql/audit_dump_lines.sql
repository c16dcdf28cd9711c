SELECT pos,
       CASE WHEN len(f) < 3 THEN 'too_few_fields'
            WHEN f[1] NOT LIKE '<%>' THEN 'bad_subject'
            WHEN f[2] NOT LIKE '<%>' THEN 'bad_predicate'
            WHEN f[3] = '' OR (f[3] LIKE '"%' AND f[3] NOT LIKE '"%"%') OR (f[3] LIKE '<%' AND f[3] NOT LIKE '%>')
                THEN 'bad_object'
            WHEN len(f) <> 4 OR f[4] <> '.' THEN 'bad_ending' END AS problem,
       line
FROM (SELECT *, string_split(line, chr(9)) AS f FROM dump_lines)
WHERE NOT starts_with(line, '#') AND regexp_matches(line, '[^ \t\n\v\f\r]') AND problem IS NOT NULL
