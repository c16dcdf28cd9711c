SELECT list_name, rule, '<' || rule || '>' AS term, count(*) AS copies, min(line_id) AS first_line
FROM (
    SELECT line_id, list_name,
           trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS trimmed,
           regexp_replace(regexp_replace(trimmed, '^<', ''), '>$', '') AS rule
    FROM rule_lines
)
WHERE rule <> ''
GROUP BY list_name, rule
