SELECT pos, tidy AS line, tidy <> original AS repaired
FROM (
    SELECT pos, original,
           if(terms.s = '', original, concat_ws(chr(9), terms.s, terms.p, terms.closed || terms.bare, '.')) AS tidy
    FROM (
        SELECT pos, line AS original, regexp_extract(
            line,
            '^[ \t]*(<[^<>[:space:]]*>|_:[^[:space:]]+)[ \t]+(<[^<>[:space:]]*>)[ \t]+'
            || '(?:(<[^<>[:space:]]*>|"(?:[^"\\\t]|\\[^\t])*"(?:@[[:alnum:]-]+|\^\^<[^<>[:space:]]*>)?)[ \t]*'
            || '|([^<"[:space:]][^[:space:]]*)[ \t]+)\.[[:space:]]*$',
            ['s', 'p', 'closed', 'bare']
        ) AS terms
        FROM dump_lines
    )
)
