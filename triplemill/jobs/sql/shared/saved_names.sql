SELECT entry[1] AS id, arg_max(entry[2], pos) AS name
FROM (
    SELECT pos, list_transform(regexp_extract_all(line, '"(?:[^"\\]|\\.)*"'), lambda t: t ->> '$') AS entry
    FROM name_file_lines
    WHERE regexp_full_match(line, '\s*"(?:[^"\\]|\\.)*"\s*:\s*"(?:[^"\\]|\\.)*"\s*,?\s*')
)
GROUP BY id
