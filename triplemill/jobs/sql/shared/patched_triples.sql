-- uses: dump_triples, last_patches
SELECT row_number() OVER (ORDER BY dump_pos NULLS LAST, changed_at, patch_id) AS pos, *
FROM (
    SELECT s, p, o, pos AS dump_pos, NULL AS patch_id, NULL AS changed_at
    FROM dump_triples ANTI JOIN (SELECT * FROM last_patches WHERE op = 'delete') USING (s, p, o)
    UNION ALL
    SELECT s, p, o, NULL, patch_id, changed_at
    FROM last_patches ANTI JOIN dump_triples USING (s, p, o) WHERE op = 'add'
)
